"""Byte-level BPE encoding and decoding implemented as joins.

A corpus has far fewer distinct words than word occurrences. Spark splits the texts, encodes each
distinct word once into a lookup table, and joins the ids back by position. The most frequent words,
which include all the hot keys, use a size-bounded broadcast; only occurrences of rare words are
shuffled. Decoding joins token ids to the vocabulary table.
"""

import ctypes
import platform
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starwright.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from starwright.llm.tasks import (
    ROW_KEY,
    Workspace,
    map_batches,
    row_key,
    slice_by_bytes,
)
from starwright.llm.tokenizer import encode_words

# Split before whitespace, and between a letter and sentence punctuation. The byte-level
# pre-tokenizer also splits there in every Unicode version, and applies its other splits per word.
_PUNCTUATION = ".,;:!?"
_WORD = rf"(?U)\s*+\p{{L}}++(?=[\s{_PUNCTUATION}])|\s*+\S++|\s++"

# Longer words are never broadcast, which bounds the broadcast size in bytes as well as rows.
MAX_COMMON_WORD_BYTES = 32

# Compressed word indices expand about tenfold when converted to token ids.
_INDEX_BYTES_PER_SLICE = 64 * 1024


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct `word` with its frequency (`uses`) and its `packed` token ids."""
    _require_byte_level(tokenizer)
    # Broadcast as JSON, because workers cache broadcasts and a deserialized tokenizer is large.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        # Disable the word cache: the words are distinct, and it would outlive the tokenizer.
        local_tokenizer.model._resize_cache(0)
        for batch in _iter_with_memory_release(batches):
            ids = Ragged.of_lists(encode_words(local_tokenizer, batch["word"]))
            yield batch.append_column("packed", ids.to_binary())

    words = docs.select(F.explode(_words()).alias("word"))
    word_counts = words.groupBy("word").agg(F.count("*").alias("uses"))
    return map_batches(word_counts, add_ids, "word string, uses long, packed binary")


def encode(
    docs: DataFrame, tokenizer: Tokenizer, max_broadcast_words: int = 400_000
) -> DataFrame:
    """Tokenize each text in full and return `doc_id` and `ids`, without adding special tokens.

    `packed` holds the same ids as little-endian 32-bit integers, the format that trainers read.
    `max_broadcast_words` limits the broadcast size and does not affect the result. Each input row
    yields one output row, even if its id is null or duplicated. A null or empty text has no token
    ids, and empty input gives empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(*row_key(), "doc_id", "text")
    with Workspace(spark, "bpe-words") as workspace:
        word_table = workspace.materialize(build_word_table(docs, tokenizer))
        short_words = word_table.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
        frequent = _select_frequent_words(short_words, max_broadcast_words)
        rare = Workspace(spark, "bpe").materialize(
            _look_up_rare_word_ids(texts, frequent, word_table)
        )
        lookup = (
            frequent.toArrow().sort_by([("uses", "descending")]).drop_columns("uses")
        )
        lookup_broadcast = spark.sparkContext.broadcast(lookup.combine_chunks())

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _map_words_to_indices(batch, lookup_broadcast.value)
            for batch in _iter_with_memory_release(batches)
        )

    def resolve_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_with_memory_release(batches):
            for row_slice in slice_by_bytes(batch["numbers"], _INDEX_BYTES_PER_SLICE):
                yield _join_by_position(batch[row_slice], lookup_broadcast.value)

    words = texts.select(
        *ROW_KEY, F.col("doc_id").cast("long"), _words().alias("words")
    )
    schema = f"{words.drop('words').schema.toDDL()}, numbers binary"
    joined = map_batches(words, index_words, schema).join(
        rare.hint("shuffle_hash"), ROW_KEY, "left"
    )
    return map_batches(
        joined, resolve_ids, "doc_id long, ids array<int>, packed binary"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the column `ids` by the `text` that it stands for; other columns stay.

    Special tokens are spelt out, unknown and null ids are skipped, and bytes that are not UTF-8
    become U+FFFD. A null or empty list gives an empty text. A column named `text` is replaced.
    """
    _require_byte_level(tokenizer)
    other_cols = encoded.drop("ids", "text").columns
    doc_cols = [*(f"carried_{index}" for index in range(len(other_cols))), "ids"]
    # Deduplicate token ids so that each is looked up only once per document.
    exploded = encoded.select(
        *other_cols, "ids", F.posexplode_outer(F.array_distinct("ids"))
    )
    vocab_table = F.broadcast(build_vocab_table(encoded.sparkSession, tokenizer))
    joined = exploded.toDF(*doc_cols, "position", "id").join(vocab_table, "id", "left")

    position = F.coalesce("position", F.lit(0))
    first_row_cols = [
        F.when(position == 0, F.col(name)).alias(name) for name in doc_cols
    ]
    pieces = joined.select(*first_row_cols, position.alias("position"), "id", "piece")
    schema = pieces.select(
        *doc_cols[:-1], F.col("piece").cast("string").alias("text")
    ).schema
    return map_batches(pieces, _reassemble_texts, schema.toDDL()).toDF(
        *other_cols, "text"
    )


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per vocabulary entry, mapping its `id` to its bytes (`piece`)."""
    # The vocabulary stores printable bytes as themselves and maps the rest to U+0100 onwards.
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    unprintable_bytes = [byte for byte in range(256) if chr(byte) not in alphabet]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable_bytes)}
    vocabulary = tokenizer.get_vocab()
    pieces = [
        (
            token.translate(byte_decoder).encode("latin-1")
            if set(token) <= alphabet
            else token.encode()
        )
        for token in vocabulary
    ]
    ids = pa.array(vocabulary.values(), pa.int32())
    return spark.createDataFrame(pa.table({"id": ids, "piece": pieces}))


def _require_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    tokens_span_words = any(
        token.lstrip
        or token.rstrip
        or any(c.isspace() or c in _PUNCTUATION for c in token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.normalizer is not None or tokens_span_words or not is_plain_byte_level:
        raise ValueError(
            "expected a plain byte-level tokenizer whose tokens lie within words"
        )


def _release_memory() -> None:
    """Release unused memory to the OS, since chaining encode and decode uses two workers."""
    pa.default_memory_pool().release_unused()
    if platform.system() == "Linux" and hasattr(
        libc := ctypes.CDLL(None), "malloc_trim"
    ):
        libc.malloc_trim(0)


def _iter_with_memory_release(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch
        _release_memory()


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD), 0)


def _select_frequent_words(word_table: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` of the most frequent words, using a histogram to avoid sorting them."""
    bucket = F.floor(16 * F.log2("uses"))
    histogram = word_table.groupBy(bucket.alias("level")).count().collect()
    cumulative_count = 0
    for row in sorted(histogram, reverse=True):
        cumulative_count += row["count"]
        if cumulative_count > limit:
            return word_table.filter(bucket > row["level"])
    return word_table


def _look_up_rare_word_ids(
    texts: DataFrame, frequent: DataFrame, word_table: DataFrame
) -> DataFrame:
    """Return the token ids of each text's words that are not in `frequent`, ordered by position."""
    words = texts.select(*ROW_KEY, F.posexplode(_words()).alias("position", "word"))
    rare = words.join(F.broadcast(frequent.select("word")), "word", "left_anti").join(
        word_table, "word"
    )
    # Duplicate rows share a key, so deduplicate to avoid collecting their words twice.
    deduplicated = (
        rare.select(*ROW_KEY, "position", "packed").repartition(*ROW_KEY).distinct()
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "packed")))
    return deduplicated.groupBy(*ROW_KEY).agg(sorted_words["packed"].alias("rare"))


def _map_words_to_indices(docs: pa.RecordBatch, lookup: pa.Table) -> pa.RecordBatch:
    """Replace each word with its 1-based index in the broadcast table, or 0 for a rare word.

    The compressed indices take about half as much shuffle space as the text would.
    """
    words = docs["words"].flatten().dictionary_encode()
    dict_indices = (
        pc.index_in(lookup["word"], words.dictionary).fill_null(-1).to_numpy()
    )
    indices = np.zeros(len(words.dictionary), np.uint32)
    indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0) + 1
    sizes = docs["words"].value_lengths().fill_null(0).to_numpy()
    # Group bytes by significance for better compression, since the high bytes are mostly zero.
    index_bytes = Ragged.of_sizes(
        indices[words.indices.to_numpy()].view(np.uint8).reshape(-1, 4), sizes
    )
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = [
        compressor.compress(index_bytes.row(row).T.tobytes())
        for row in range(index_bytes.rows)
    ]
    return docs.drop_columns("words").append_column(
        "numbers", pa.array(compressed, pa.binary())
    )


def _join_by_position(docs: pa.RecordBatch, lookup: pa.Table) -> pa.RecordBatch:
    """Resolve word indices to token ids via the broadcast table, filling in rare words in order."""
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, docs["numbers"].to_pylist()
    )
    byte_planes = [
        np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in decompressed
    ]
    indices = np.hstack(byte_planes).T.flatten().view(np.int32) - 1
    matches = (
        lookup["packed"].take(pa.array(indices, mask=indices < 0)).combine_chunks()
    )
    packed = Ragged.of_bytes(
        pc.replace_with_mask(matches, matches.is_null(), docs["rare"].flatten())
    )
    doc_offsets = sizes_to_offsets([planes.shape[1] for planes in byte_planes])
    ids = Ragged(packed.values.view(np.int32), packed.offsets[doc_offsets] // 4)
    columns = [docs["doc_id"], ids.to_lists(), ids.to_binary()]
    return pa.record_batch(columns, ["doc_id", "ids", "packed"])


def _align_batches_to_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to document boundaries, each with its document offsets.

    A broadcast join preserves row order, so documents can be reassembled from the stream without
    another shuffle. The order is validated against the `position` column.
    """

    def flush(
        chunks: list[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        if any(chunk.num_rows for chunk in chunks):
            combined = pa.concat_batches(chunks)
            positions = combined["position"].to_numpy()
            offsets = np.append(np.flatnonzero(positions == 0), len(positions))
            if not np.array_equal(positions, concat_ranges(0, np.diff(offsets))):
                raise RuntimeError("the parts of a document arrived out of order")
            yield combined, offsets

    buffer = []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["position"].to_numpy() == 0)
        if len(doc_starts):
            yield from flush([*buffer, batch[: doc_starts[-1]]])
            buffer, batch = [], batch[doc_starts[-1] :]
        buffer.append(batch)
    yield from flush(buffer)


def _reassemble_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _release_memory()
    for rows, offsets in _align_batches_to_documents(batches):
        docs = rows.take(offsets[:-1])
        pieces = Ragged.of_bytes(
            rows["piece"].take(pc.index_in(docs["ids"].flatten(), rows["id"]))
        )
        token_offsets = sizes_to_offsets(
            docs["ids"].value_lengths().fill_null(0).to_numpy()
        )
        doc_bytes = (
            Ragged(pieces.values, pieces.offsets[token_offsets]).to_binary().to_pylist()
        )
        texts = pa.array(
            [text.decode(errors="replace") for text in doc_bytes], pa.string()
        )
        yield docs.append_column("text", texts).drop_columns(
            ["ids", "position", "id", "piece"]
        )
