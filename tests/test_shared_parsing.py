"""Test that option jobs parse each response once and cache only parsed data. All responses are synthetic."""

from tapeloom.sources import option_chains
from tapeloom.sources.inputs import InputTables
from tapeloom.streaming.options import start_strike_pcr
from tests.support import build
from tests.support.build import day, values


def test_option_chain_stream_does_not_cache_raw_responses(
    spark, store, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    cached_columns = set()
    original_persist = dataframe_cls.persist
    monkeypatch.setattr(
        dataframe_cls,
        "persist",
        lambda df: cached_columns.update(df.columns) or original_persist(df),
    )
    build.append_input_file(
        tmp_path,
        "option_chains",
        build.make_chain_responses(spark, (1, "A", 0, 5), (2, "B", 0, 7)).toArrow(),
    )
    responses = InputTables(spark, str(tmp_path)).stream("option_chains")
    start_strike_pcr(
        responses, build.make_listings(spark, "A"), store
    ).awaitTermination()
    assert "legs" in cached_columns and "http_status" not in cached_columns
    assert values(store.strike_pcr().read(), "symbol", "put_contracts") == [("A", 5)]
    assert values(store.held_rows("strike_pcr").read(), "symbol", "payload") == [
        ("B", build.make_chain_payload({1: (7, 10)}))
    ]
