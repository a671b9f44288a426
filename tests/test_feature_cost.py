"""Shuffle volume and storage size of the feature table. All prices are synthetic."""

import pyarrow.parquet as pq

from tapeloom.jobs import prices
from tapeloom.jobs.store import Store
from tests.support import build
from tests.support.build import day, values
from tests.support.meters import metered

SYMBOLS, DAYS = [f"S{i}" for i in range(40)], 100


def seed_feature_store(store: Store) -> None:
    history = []
    for i, symbol in enumerate(SYMBOLS):
        closes = [50 + (i + 3) * offset * offset % 997 / 100 for offset in range(DAYS)]
        history += build.make_history_rows(symbol, closes, i * DAYS)
    spark = store.spark
    tables = build.make_df(spark, "bar_history", history[::-1]), build.make_df(
        spark, "vendor_bars", []
    )
    prices.refresh_features(*tables, build.make_listings(spark, *SYMBOLS), store)


def test_restatement_does_not_shuffle_unaffected_symbols(no_broadcasts, tmp_path):
    seed_feature_store(store := Store(no_broadcasts, str(tmp_path)))
    revisions = [
        build.make_download_row(1, DAYS, "S0", 0, 7.0),
        build.make_download_row(2, DAYS, "S9", DAYS - 1, 7.0),
    ]
    downloads = build.make_df(no_broadcasts, "vendor_bars", revisions)
    listings = build.make_listings(no_broadcasts, *SYMBOLS)
    with metered(no_broadcasts) as metrics:
        rewritten = prices.restate_features(downloads, listings, store)
    stale_keys = [
        *(("S0", day(offset)) for offset in range(DAYS)),
        ("S9", day(DAYS - 1)),
    ]
    assert values(rewritten, "symbol", "trade_date") == stale_keys
    assert metrics.rows_shuffled < len(SYMBOLS) * DAYS / 2


def test_feature_table_is_smaller_than_plain_parquet_copy(store, tmp_path):
    seed_feature_store(store)
    store.bar_features().read().write.option(
        "parquet.enable.dictionary", False
    ).parquet(str(tmp_path / "copy"))
    copy_bytes = sum(
        file.stat().st_size for file in (tmp_path / "copy").glob("*.parquet")
    )
    assert sum(file.size for file in store.bar_features().files()) < 0.9 * copy_bytes


def test_initial_load_is_ordered_by_key_without_sorting_wide_rows(
    spark, store, monkeypatch
):
    df_class = type(spark.range(0))
    sorted_columns = set()
    original_sort = df_class.sortWithinPartitions

    def sort_spy(df, *keys):
        sorted_columns.update(df.columns)
        return original_sort(df, *keys)

    monkeypatch.setattr(df_class, "sortWithinPartitions", sort_spy)
    seed_feature_store(store)
    assert "close_price" in sorted_columns and "pivot" not in sorted_columns
    table = store.bar_features()
    paths = [f"{table.path}/load={file.load}/{file.name}" for file in table.files()]
    keys_per_file = [pq.ParquetFile(path).read(table.keys) for path in paths]
    assert sum(map(len, keys_per_file)) == len(SYMBOLS) * DAYS
    assert all(
        keys == keys.sort_by([(key, "ascending") for key in table.keys])
        for keys in keys_per_file
    )
