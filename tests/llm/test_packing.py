import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.packing import (
    HarmonicPacking,
    DocumentChunk,
    WordEncoder,
    pack_documents,
)
from starwright.llm.tokenizer import load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_indexed_corpus,
    generate_text,
)
from tests.support.frames import collect_sorted_tuples

FRAGMENTS = [*"aB  \n\t\x0b.,'7Σİé́漢😀 \x1c", "'s", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("word_bpe_49k.json")


def test_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n, n * 7 % 900) for n in range(400)),
    ]
    chunks = pack_documents(
        make_indexed_corpus(spark, texts), tokenizer, end_id=1
    ).collect()

    documents = defaultdict(list)
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(documents[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length
        )
        documents[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        sequences[chunk.sequence_id].append(chunk)
    assert all(chunk.doc_tokens == len(documents[chunk.doc_id]) for chunk in chunks)
    for doc_id, text in enumerate(texts):
        assert documents[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]

    for sequence in sequences.values():
        offsets, lengths = zip(
            *sorted((chunk.offset, chunk.length) for chunk in sequence)
        )
        assert (*offsets, sum(lengths)) == (0, *accumulate(lengths)) and sum(
            lengths
        ) <= 2048
        if (size_class := sequence[0].size_class) < HarmonicPacking().classes:
            assert [2048 // length for length in lengths] == [size_class] * size_class
    assert sum(chunk.length for chunk in chunks) > 0.98 * 2048 * len(sequences)


def test_full_slack_does_not_split_short_documents():
    packer = HarmonicPacking(capacity=100, classes=5, slack=100)
    assert list(packer.cut(70)) == [(0, 70)] and list(packer.cut(130)) == [
        (0, 100),
        (100, 30),
    ]
    chunks = [
        DocumentChunk(0, 0, size, np.zeros(size))
        for size in (34, 26, 50, 33, 30, 40, 9, 51)
    ]
    packed = [
        (size_class, [len(chunk.ids) for chunk in sequence])
        for size_class, sequence in packer.fill(chunks)
    ]
    assert packed == [(2, [34, 50]), (3, [26, 33, 30]), (1, [51]), (5, [40, 9])]


def test_packing_is_independent_of_row_order(spark, tokenizer):
    docs = make_indexed_corpus(
        spark, [generate_text(n, 200) for n in range(30)]
    ).coalesce(1)
    reversed_docs = docs.sort("doc_id", ascending=False).limit(30)
    first, second = (
        collect_sorted_tuples(pack_documents(df, tokenizer, 1))
        for df in (docs, reversed_docs)
    )
    assert first == second


def test_duplicate_rows_null_ids_and_empty_input(spark, tokenizer):
    packed_df = pack_documents(
        corpus(spark, [(1, "a"), (1, "a"), (None, None)]), tokenizer, 1
    )
    assert collect_sorted_tuples(packed_df, "doc_id", "length") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert pack_documents(make_indexed_corpus(spark, []), tokenizer, 1).isEmpty()


def test_encoder_with_small_cache_matches_tokenizer(tokenizer):
    encoder = WordEncoder(tokenizer, memory=1500)
    rng = random.Random(0)
    for _ in range(20):
        texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(30)]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="sum of its words"):
        pack_documents(
            make_indexed_corpus(spark, ["a"]), load_tokenizer("byte_bpe_50k.json"), 1
        )
