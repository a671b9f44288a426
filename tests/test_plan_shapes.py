"""Test physical plan properties that affect performance on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from tapeloom.jobs.prices import apply_corrections
from tapeloom.operators.indicators import with_all_features
from tapeloom.operators.loads import extend_series
from tapeloom.plans.catalog import QUERIES
from tapeloom.plans.common import clean_bars, read, read_inputs
from tapeloom.sources.news_feeds import parse_feeds
from tapeloom.sources.option_chains import parse_chains
from tapeloom.workspace import new_temp_path, get_checkpoint_dir


@pytest.fixture
def plan(spark, tiny_dir, capsys):
    """Return a function that captures the physical plan of a DataFrame or a named query."""

    def explain(query, mode: str = "simple") -> str:
        (QUERIES[query](spark, tiny_dir) if isinstance(query, str) else query).explain(
            mode
        )
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"- Exchange ", plan_text))


def test_all_features_use_one_shuffle_one_sort_and_one_python_pass_after_cleaning(
    spark, tiny_dir, plan
):
    plan_text = plan(with_all_features(clean_bars(spark, tiny_dir)))
    assert (
        count_shuffles(plan_text),
        plan_text.count("- Sort "),
        plan_text.count("MapInArrow"),
    ) == (2, 1, 1)


def test_merging_downloads_adds_no_shuffle_to_feature_plan(spark, tiny_dir, plan):
    history = read(spark, tiny_dir, "bar_history")
    downloaded = history.drop("bar_id").withColumn("run_date", history["trade_date"])
    plan_text = plan(with_all_features(extend_series(history, downloaded)))
    assert (count_shuffles(plan_text), plan_text.count("- Sort ")) == (1, 1)


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("price_levels", 1),
        ("ingest_news_feeds", 1),
        ("volume_pcr_by_expiry", 1),
        ("adx_trend", 2),
        ("max_drawdown", 2),
        ("price_level_hits", 2),
        ("fit_return_autoregression", 2),
        ("strike_pcr_signals", 2),
        ("max_pain_strike", 2),
    ],
)
def test_query_has_expected_shuffle_count_and_no_expensive_operators(plan, name, count):
    plan_text = plan(name)
    assert count_shuffles(plan_text) == count
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan_text
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    expected_schema = (
        "struct<bar_id:bigint,symbol:string,trade_date:date,close_price:double>"
    )
    assert f"ReadSchema: {expected_schema}" in plan("ema_trend", "formatted")
    assert "EqualTo(instrument,OPTSTK)" in plan("daily_symbol_pcr", "formatted")
    assert "zip_bytes" not in plan("missing_archive_days", "formatted")


def test_date_deduplication_uses_partial_aggregation_without_sort(plan):
    plan_text = plan("price_levels")
    assert "partial_max_by" in plan_text
    assert "Sort" not in plan_text


@pytest.mark.parametrize("name", ["top_movers", "open_interest_walls"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_crossovers_are_unpivoted_after_last_sort(plan):
    plan_text = plan("indicator_crossovers")
    assert plan_text.rindex("Generate ") < plan_text.index("- Sort ")


def test_each_payload_is_parsed_once(plan):
    assert plan("ingest_news_feeds", "formatted").count("from_json(") == 3


@pytest.mark.parametrize(
    ("parse", "table"),
    [(parse_chains, "option_chains"), (parse_feeds, "news_responses")],
)
def test_payloads_are_parsed_before_their_only_shuffle(
    spark, tiny_dir, plan, parse, table
):
    plan_text = plan(parse(read(spark, tiny_dir, table)), "formatted")
    raw_payload = re.search(r"Scan parquet \nOutput .*(payload#\d+)", plan_text)[1]
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput (.*)", plan_text)
    assert not re.search(rf"{raw_payload}\b", shuffled_columns)


@pytest.mark.parametrize(
    ("name", "hot_keys", "raw_column"),
    [
        ("open_interest_change", {"symbol", "trade_date"}, "strike"),
        ("pcr_by_moneyness", {"symbol", "trade_date"}, "strike"),
        ("pcr_by_strike", {"symbol", "trade_date"}, "strike"),
        ("approx_traded_contracts", {"symbol"}, "strike"),
        ("tag_entities", {"_first", "phrase", "_length"}, "article_id"),
        ("score_headlines", {"token"}, "_digest"),
    ],
)
def test_shuffles_avoid_hot_key_skew_with_broadcasts_disabled(
    no_broadcasts, tiny_dir, plan, name, hot_keys, raw_column
):
    # The sample's largest (symbol, trade_date) key only counts as skewed when there are many shuffle partitions.
    no_broadcasts.conf.set("spark.sql.shuffle.partitions", "200")
    plan_text = plan(QUERIES[name](no_broadcasts, tiny_dir), "formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning(.*)", plan_text
    )
    shuffle_keys = [
        set(re.findall(r"(\w+)#", args))
        for columns, args in exchanges
        if re.search(rf"\b{raw_column}#", columns)
    ]
    assert exchanges and not [keys for keys in shuffle_keys if keys <= hot_keys]


def test_symbol_filter_is_pushed_down_to_upserted_table_scans(
    spark, tiny_dir, store, plan
):
    apply_corrections(
        *read_inputs(spark, tiny_dir, "bar_history", "vendor_bars", "listings"), store
    )
    symbol = store.bar_changes().read().filter("outcome = 'inserted'").first().symbol
    plan_text = plan(store.bars().read_symbol(symbol), "formatted")
    assert (
        plan_text.count(f"EqualTo(symbol,{symbol})")
        == plan_text.count("ReadSchema")
        == 2
    )


def test_temp_paths_use_checkpoint_dir_and_require_it_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_temp_path(configured_session, "x").startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
