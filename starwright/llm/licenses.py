"""License notice detection using conditional compression.

A text block that contains a notice compresses much better when that notice is used as the
compression dictionary. Candidate blocks are spans of license vocabulary around a cue keyword. Each
distinct block is compressed against every template with enough word overlap, using the template as
a raw Zstandard dictionary. These templates are ranked by bytes saved, and all of them are verified
word by word in that order, since a single word can distinguish two licenses.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starwright.llm.license_templates import (
    LICENSE_KEYWORDS,
    CRITICAL_WORDS,
    Template,
    build_standard_templates,
)
from starwright.llm.tasks import ROW_KEY, Workspace, map_batches, row_key, make_text_udf
from starwright.operators.joins import prepare_for_skew_join
from starwright.runtime.session import get_shuffle_partitions

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_FINDINGS_SCHEMA = "array<struct<license: string, saved_bytes: int, missing: array<string>, added: array<string>>>"


class TemplateMatch(NamedTuple):
    """The word offsets of a template match within a block, with the missing and added words."""

    start: int
    end: int
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    tolerance: float = 0.15,
) -> DataFrame:
    """Return each document's `doc_id`, sorted `licenses` and supporting `findings`.

    A finding holds the template's `saved_bytes` and the `missing` and `added` words, each limited
    to `tolerance` times the template length. Case, punctuation and layout are ignored. If two
    templates match the same span, the one matching more words wins, with ties broken by rank.

    Null or empty texts have no findings. Long texts are scanned in full, in blocks of bounded size.
    Each input row yields one output row, even with a null or duplicate id. Empty input yields an
    empty result.
    """
    notices = [
        (name, _words(text)) for name, text in templates or build_standard_templates()
    ]
    if not all(
        any(word.startswith(tuple(cues)) for word in words) for _, words in notices
    ):
        raise ValueError(
            "every template needs a cue, or no block would be a candidate for it"
        )
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(notices, tolerance)
        for batch in batches:
            parts = (block.split("|") for block in batch["block"].to_pylist())
            matches = [
                list(matcher.findings(block.split(), prefix.split()))
                for prefix, block in parts
            ]
            yield batch.select(["digest"]).append_column(
                "findings", pa.array(matches, findings_type)
            )

    candidates = _extract_candidate_blocks(notices, cues, tolerance)
    doc_blocks = docs.select(*row_key(), "doc_id", candidates.alias("blocks"))
    doc_blocks = Workspace(docs.sparkSession, "licenses").materialize(doc_blocks)
    blocks = doc_blocks.select(*ROW_KEY, F.explode("blocks").alias("block"))
    blocks = blocks.withColumn("digest", F.md5("block"))
    # Blocks are small but expensive to match, so size-based partitioning would use too few tasks.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    unique_blocks = (
        blocks.select("digest", "block")
        .distinct()
        .repartition(num_partitions, "digest")
    )
    block_findings = map_batches(
        unique_blocks, match_blocks, f"digest string, findings {_FINDINGS_SCHEMA}"
    )

    doc_findings = blocks.join(
        prepare_for_skew_join(block_findings.where(F.size("findings") > 0)), "digest"
    )
    doc_findings = doc_findings.select(
        *ROW_KEY, F.explode("findings").alias("finding")
    ).groupBy(*ROW_KEY)
    doc_findings = doc_findings.agg(
        F.sort_array(F.collect_set("finding")).alias("findings")
    )
    findings = F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA))
    licenses = F.array_distinct(findings["license"]).alias("licenses")
    return doc_blocks.join(doc_findings, ROW_KEY, "left").select(
        "doc_id", licenses, findings.alias("findings")
    )


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower().replace("licenc", "licens"))


def _stride(notices: list[tuple[str, list[str]]]) -> int:
    """Return the sliding window stride in words. A full block is two strides long."""
    return 2 * max(len(words) for _, words in notices)


def _compute_edit_limits(
    notices: list[tuple[str, list[str]]], tolerance: float
) -> list[int]:
    """Return each template's edit limit, applied separately to missing and added words."""
    return [int(tolerance * len(words)) for _, words in notices]


def _extract_candidate_blocks(
    notices: list[tuple[str, list[str]]], cues: Sequence[str], tolerance: float
) -> Column:
    """Extract blocks of lowercase words from `text`. Only texts with a cue are sent to Python.

    Each block is encoded as `prefix|block`, where the prefix holds the preceding words of its span.
    """
    vocabulary = {word for _, words in notices for word in words}
    cues, stride = tuple(cues), _stride(notices)
    # Split only at runs of out-of-vocabulary words that exceed every template's edit limit.
    max_gap = max(_compute_edit_limits(notices, tolerance))

    def iter_blocks(words: list[str]) -> Iterator[str]:
        positions = [i for i, word in enumerate(words) if word in vocabulary]
        gaps = [
            i
            for i in range(1, len(positions))
            if positions[i] - positions[i - 1] - 1 > max_gap
        ]
        for lo, hi in pairwise([0, *gaps, len(positions)] if positions else []):
            span = words[positions[lo] : positions[hi - 1] + 1]
            for start in range(0, max(len(span) - stride + 1, 1), stride):
                block = span[start : start + 2 * stride]
                if any(word.startswith(cues) for word in block):
                    prefix = span[max(start - stride, 0) : start]
                    yield f"{' '.join(prefix)}|{' '.join(block)}"

    def split_into_blocks(texts: pa.Array) -> pa.Array:
        blocks = [
            sorted(set(iter_blocks(_words(text or "")))) for text in texts.to_pylist()
        ]
        return pa.array(blocks, pa.list_(pa.string()))

    has_cue = F.col("text").rlike("(?i)" + "|".join(map(re.escape, cues)))
    return make_text_udf(split_into_blocks, "array<string>")(
        F.when(has_cue, F.col("text"))
    )


class LicenseMatcher:
    """Ranks templates for a block by compression savings and verifies them word by word."""

    def __init__(self, notices: list[tuple[str, list[str]]], tolerance: float):
        self._notices = notices
        self._stride = _stride(notices)
        self._allowed = _compute_edit_limits(notices, tolerance)
        self._counts = [Counter(words) for _, words in notices]
        self._essential = [
            set(filter(_is_critical_word, words)) for _, words in notices
        ]
        texts = [_to_padded_bytes(words) for _, words in notices]
        self._plain = _build_compressor(_to_padded_bytes([]))
        self._informed = [_build_compressor(text) for text in texts]
        self._most = [
            max(*self._savings(text, [index]), 1) for index, text in enumerate(texts)
        ]

    def _savings(self, block: bytes, indices: list[int]) -> list[int]:
        baseline_size = len(self._plain.compress(block))
        return [
            baseline_size - len(self._informed[index].compress(block))
            for index in indices
        ]

    def _possible(self, words: list[str]) -> list[int]:
        """Return the indices of all templates that `match_template` could accept.

        This prefilter has no false negatives: absent words are missing in any alignment.
        """
        present, counts = set(words), Counter(words)
        return [
            index
            for index, max_edits in enumerate(self._allowed)
            if self._essential[index] <= present
            and (self._counts[index] - counts).total() <= max_edits
        ]

    def ranking(self, words: list[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) pairs, sorted by descending normalized savings.

        Savings are normalized by what each template saves on its own text. Templates with no
        savings are kept and ranked last, since even an exact match may save none in a short block.
        """
        candidates = self._possible(words)
        savings = zip(candidates, self._savings(_to_padded_bytes(words), candidates))
        return sorted(savings, key=lambda entry: -entry[1] / self._most[entry[0]])

    def findings(
        self, block: list[str], prefix: Sequence[str] = ()
    ) -> Iterator[tuple[str, int, list[str], list[str]]]:
        """Yield the best match, then repeat the search on the words before and after it.

        `prefix` provides the context to tell whether a notice at the start of the block began
        earlier or is negated.
        """
        # Matches starting in the second half of a full block may be truncated, so leave them to
        # the next block, which overlaps that half.
        start_limit = len(prefix) + (
            self._stride if len(block) == 2 * self._stride else len(block)
        )
        words = [*prefix, *block]
        pending = [(0, len(words))]
        while pending:
            start, end = pending.pop()
            if start < min(end, start_limit) and (best := self._best(words[start:end])):
                name, saved_bytes, match = best
                if len(prefix) <= start + match.start < start_limit:
                    yield name, saved_bytes, match.missing, match.added
                pending += [(start, start + match.start), (start + match.end, end)]

    def _best(self, words: list[str]) -> tuple[str, int, TemplateMatch] | None:
        best, best_score = None, 0
        for index, saved_bytes in self.ranking(words):
            name, template = self._notices[index]
            if match := match_template(template, words, self._allowed[index]):
                score = len(template) - 2 * len(match.missing) - len(match.added)
                if score > best_score:
                    best = (name, saved_bytes, match)
                    best_score = score
        return best


def match_template(
    template: list[str], words: list[str], max_edits: int
) -> TemplateMatch | None:
    """Return a fuzzy match within `max_edits` that changes no critical words, or None.

    The sequences are aligned on their longest common run. If that alignment is rejected, the words
    on each side of the run are searched in turn, since a block can mention a license several times.
    """
    matcher = SequenceMatcher(None, template, words, False)
    template_counts = Counter(template)
    pending = [(0, len(words))]
    while pending:
        start, end = pending.pop()
        run = matcher.find_longest_match(blo=start, bhi=end)
        if (
            run.size
            and (template_counts - Counter(words[start:end])).total() <= max_edits
        ):
            window_start = max(run.b - run.a - max_edits, start)
            window_end = min(run.b - run.a + len(template) + max_edits, end)
            if match := _match_template_at(
                template, words, window_start, window_end, max_edits
            ):
                return match
            pending += [(run.b + run.size, end), (start, run.b)]
    return None


def _match_template_at(
    template: list[str],
    words: list[str],
    window_start: int,
    window_end: int,
    max_edits: int,
) -> TemplateMatch | None:
    window = words[window_start:window_end]
    runs = SequenceMatcher(None, template, window, False).get_matching_blocks()[:-1]
    if not runs:
        return None
    missing, added = template[: runs[0].a], []
    for run, next_run in pairwise(runs):
        missing += template[run.a + run.size : next_run.a]
        added += window[run.b + run.size : next_run.b]
    missing += template[runs[-1].a + runs[-1].size :]

    start = window_start + runs[0].b
    end = window_start + runs[-1].b + runs[-1].size
    has_critical_edit = any(
        map(_is_critical_word, missing)
    ) or not CRITICAL_WORDS.isdisjoint(added)
    is_negated = words[max(start - 1, 0) : start] == ["not"]
    if max(len(missing), len(added)) > max_edits or has_critical_edit or is_negated:
        return None
    return TemplateMatch(start, end, missing, added)


def _is_critical_word(word: str) -> bool:
    """Return whether omitting the word, e.g. a version number, changes a notice's meaning."""
    return word in CRITICAL_WORDS or word[0].isdigit()


def _to_padded_bytes(words: list[str]) -> bytes:
    # Zstandard finds no matches that begin in the last few bytes of a block or a dictionary.
    return f" {' '.join(words)} ".encode() + b"\n" * 16


def _build_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        9, source_size=4096, min_match=4
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
