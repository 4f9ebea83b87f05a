"""Sequence packing for training data using Harmonic bin packing (Lee and Lee, 1985).

A chunk longer than 1/(k+1) and at most 1/k of the sequence capacity belongs to size class k, and
every sequence of that class holds exactly k chunks. The shortest chunks are packed with next-fit.
The only state is one open sequence per class, so each task packs its own partition without a
shuffle or any coordination with other tasks.

Harmonic packing of arbitrary lengths wastes about a fifth of the capacity. Since documents can be
split, they are split at size class boundaries so that each chunk fills its slot.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm.ragged import Ragged, sizes_to_offsets
from starwright.llm.tasks import map_batches
from starwright.llm.tokenizer import encode_words

_NUMERIC_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
]
_SCHEMA = ", ".join(f"`{name}` long" for name in _NUMERIC_COLUMNS) + ", ids binary"
_SEQUENCES_PER_BATCH = 256


class DocumentChunk(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPacking:
    """Packs sequences of `capacity` tokens in `classes` size classes, the last of which is mixed.

    A chunk is split again if it would leave more than `slack` tokens of its slot unused. If `slack`
    equals `capacity`, only documents longer than a sequence are split.
    """

    capacity: int = 2048
    classes: int = 24
    slack: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 2 or self.slack < 0:
            raise ValueError(f"cannot pack with {self}")

    def size_class(self, length: int) -> int:
        return min(self.capacity // length, self.classes)

    def cut(self, num_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield the start offset and length of each chunk of a document."""
        start = 0
        while start < num_tokens:
            length = min(num_tokens - start, self.capacity)
            size_class = self.size_class(length)
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.slack
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length

    def fill(
        self, chunks: Iterable[DocumentChunk]
    ) -> Iterator[tuple[int, list[DocumentChunk]]]:
        """Yield (size class, sequence) pairs, repacking incomplete sequences in the mixed class."""
        open_sequences = defaultdict(list)
        free_space = self.capacity
        for chunk in chunks:
            size_class = self.size_class(len(chunk.ids))
            if size_class == self.classes:
                if len(chunk.ids) > free_space:
                    yield size_class, open_sequences.pop(size_class)
                    free_space = self.capacity
                free_space -= len(chunk.ids)
            open_sequences[size_class].append(chunk)
            if len(open_sequences[size_class]) == size_class < self.classes:
                yield size_class, open_sequences.pop(size_class)
        for sequence in self._first_fit(
            [chunk for seq in open_sequences.values() for chunk in seq]
        ):
            yield self.classes, sequence

    def _first_fit(self, chunks: list[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        chunks = sorted(chunks, key=lambda chunk: -len(chunk.ids))
        while chunks:
            free_space = self.capacity
            sequence = []
            remaining = []
            for chunk in chunks:
                if len(chunk.ids) <= free_space:
                    sequence.append(chunk)
                    free_space -= len(chunk.ids)
                else:
                    remaining.append(chunk)
            yield sequence
            chunks = remaining


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    packer: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack every token into exactly one sequence.

    Returns one row per chunk: `doc_id`, its `start` in the document, its `length`, `doc_tokens`,
    `sequence_id` (unique but not consecutive), its `offset` in the sequence, the sequence's
    `size_class`, and `ids` as little-endian 32-bit integers. The tokenizer must discard whitespace
    between words.

    A null or empty text encodes to just `end_id`, and long texts are split into chunks as needed.
    Every row is packed, including duplicates and rows with a null id. Empty input yields no chunks.
    Rows are sorted within each partition so that task retries produce the same sequences.
    """
    combined, first, second = encode_words(
        tokenizer, pa.array(["a, \nb", "a,", "b"])
    ).to_pylist()
    if combined != first + second:
        raise ValueError("the tokenizer does not encode a text as the sum of its words")
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused as well.
    worker_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentChunk]:
        encoder = worker_state.value.setdefault(
            "encoder", WordEncoder(worker_state.value["tokenizer"])
        )
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                ids = np.append(encoded.row(row), end_id).astype("<u4")
                for start, length in packer.cut(len(ids)):
                    yield DocumentChunk(
                        doc_id, start, len(ids), ids[start : start + length]
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            packer.fill(iter_chunks(batches)), TaskContext.get().partitionId() << 32
        )
        return map(_to_record_batch, batched(sequences, _SEQUENCES_PER_BATCH))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _SCHEMA
    )


def _to_record_batch(
    sequences: Iterable[tuple[int, tuple[int, list[DocumentChunk]]]],
) -> pa.RecordBatch:
    metadata, token_bytes = [], []
    for sequence_id, (size_class, chunks) in sequences:
        offset = 0
        for doc_id, start, doc_tokens, ids in chunks:
            metadata.append(
                (doc_id, start, len(ids), doc_tokens, sequence_id, offset, size_class)
            )
            token_bytes.append(ids.tobytes())
            offset += len(ids)
    columns = [pa.array(column, pa.int64()) for column in zip(*metadata)]
    return pa.record_batch(
        [*columns, pa.array(token_bytes)], [*_NUMERIC_COLUMNS, "ids"]
    )


class WordEncoder:
    """Encodes texts word by word, caching the token ids of frequent words in `memory` bytes."""

    def __init__(self, tokenizer: Tokenizer, memory: int = 48 * 1024**2):
        self._tokenizer, self._memory = tokenizer, memory
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Ragged:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        slots = self._slots(words.dictionary)[words.indices.to_numpy()]
        ids = Ragged.of_lists(self._ids).take(slots)
        self._uses += np.bincount(slots, minlength=len(self._uses))
        if self._words.nbytes + self._ids.nbytes > self._memory:
            self._forget()
        # The cache arrays grow with each batch, so Arrow cannot reuse their previous allocations.
        pa.default_memory_pool().release_unused()
        return Ragged(
            ids.values,
            ids.offsets[sizes_to_offsets(word_lists.value_lengths().to_numpy())],
        )

    def _forget(self) -> None:
        """Evict the words with the fewest uses per byte to free a quarter of the memory budget."""
        lengths = (
            pc.binary_length(self._words).to_numpy(),
            self._ids.value_lengths().to_numpy(),
        )
        entry_bytes = 8 + lengths[0] + 4 * lengths[1]
        ranked = np.argsort(-self._uses / entry_bytes)
        retained = ranked[np.cumsum(entry_bytes[ranked]) <= 0.75 * self._memory]
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained]

    def _slots(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any uncached words."""
        positions = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        slots = np.full(len(unique_words), -1)
        slots[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = unique_words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays(
            [self._ids, encode_words(self._tokenizer, new_words)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.append(self._uses, np.zeros(len(new_words), np.int64))
        return slots
