"""Test that an interrupted pipeline resumes from its checkpoints and invalidates them when inputs change."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows, collect_sorted_values
from tradeloom.llm.stored_stages import run_checkpointed_stages

NON_EMPTY_TEXT_STAGE = "filled", lambda spark, docs, data_dir: docs.filter("text != ''")
NON_NULL_ID_STAGE = "named", lambda spark, docs, data_dir: docs.filter(
    "doc_id IS NOT NULL"
)


def lose_the_cluster(spark, docs, data_dir):
    raise ConnectionError


@pytest.fixture
def run(store, tmp_path):
    docs = pa.table(
        {
            "doc_id": [1, 1, None, 2, 3],
            "text": ["a", "a", "b", "", None],
            "_metadata": ["extra"] * 5,
        }
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "labels.parquet")
    return lambda *stages: collect_sorted_rows(
        run_checkpointed_stages(store, stages, str(tmp_path), ["labels"])
    )


def test_resumed_run_skips_completed_stages(run, store):
    with pytest.raises(ConnectionError):
        run(NON_EMPTY_TEXT_STAGE, ("named", lose_the_cluster))
    assert run(("filled", lose_the_cluster), NON_NULL_ID_STAGE) == [
        (1, "filled", 5, 3, True),
        (2, "named", 3, 2, False),
    ]
    assert collect_sorted_values(store.read("named"), "doc_id") == [1, 1]


def test_recomputes_when_inputs_or_upstream_stages_change(run, store, tmp_path):
    run(NON_EMPTY_TEXT_STAGE, NON_NULL_ID_STAGE)
    assert run(NON_NULL_ID_STAGE) == [(1, "named", 5, 4, False)]
    pq.write_table(pa.table({"doc_id": [1, 2]}), tmp_path / "labels.parquet")
    assert run(NON_NULL_ID_STAGE) == [(1, "named", 5, 4, False)]
    pq.write_table(
        pq.read_table(tmp_path / "documents.parquet")[:0],
        tmp_path / "documents.parquet",
    )
    assert run(NON_NULL_ID_STAGE) == [(1, "named", 0, 0, False)]
    assert store.read("named").isEmpty()
