from tests.support import assert_same_rows, make_df, run_concurrently
from tripmill.llm import corpus


def test_store_preserves_session_config(spark):
    def get_settings():
        return [spark.conf.get(name) for name in corpus.STEP_SETTINGS]

    original_settings = get_settings()
    futures = run_concurrently(
        lambda size: corpus.store(spark.range(size), "numbers").count(), range(8)
    )
    assert [future.result() for future in futures.values()] == list(
        range(8)
    ) and get_settings() == original_settings


def test_id_filters_handle_id_sets_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(corpus, "fits_broadcast", lambda df: False)
    rows = [("a", 1), ("b", 2), ("c", 2), ("d", None)]
    df = make_df(spark, rows, "listed_id string, doc_id long")
    ids_df = make_df(spark, [(2,), (2,), (None,), (9,)], "id long")
    assert_same_rows(corpus.filter_by_ids(df, ids_df), [("b", 2), ("c", 2)])
    assert_same_rows(corpus.exclude_ids(df, ids_df), [("a", 1), ("d", None)])
