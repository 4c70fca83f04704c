"""Test that task input batches are bounded in size and deterministic across retries."""

import pyarrow as pa

from tallybook.llm.corpus import select_utf8_texts
from tallybook.llm.tasks import map_texts, split_text_batches
from tests.llm.corpora import documents


def test_batch_exceeds_byte_limit_by_at_most_one_row():
    texts = [b"x" * size for size in (0, 4, 4, 4, 50, 0, 0, 9, 1, 1)]
    record_batches = split_text_batches(
        [pa.record_batch({"text": texts})], batch_bytes=10
    )
    batches = [batch["text"].to_pylist() for batch in record_batches]
    assert [text for batch in batches for text in batch] == texts
    assert all(sum(map(len, batch[:-1])) <= 10 for batch in batches)


def test_small_table_is_batched_in_deterministic_order(spark):
    texts = select_utf8_texts(
        documents(spark, [(n, "words") for n in range(300)], partitions=5)
    )
    ids_per_batch = map_texts(
        texts,
        lambda batch: pa.record_batch({"ids": [batch["doc_id"].to_pylist()]}),
        "ids array<long>",
    )
    batches = [row.ids for row in ids_per_batch.collect()]
    assert sorted(doc_id for batch in batches for doc_id in batch) == list(range(300))
    assert all(batch == sorted(batch) for batch in batches)
