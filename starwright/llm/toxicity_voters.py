"""Toxicity voters based on English lexicons, regex patterns and lexicons mined from labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.hashing import tokenize_words_and_symbols
from starwright.llm.ragged import Ragged
from starwright.llm.shingles import compute_minhashes, build_shingle_sets
from starwright.llm.tasks import Workspace, make_text_udf

# Abusive English words by category.
LEXICONS = {
    "insult": "clown cretin dimwit dumb fool idiot idiots imbecile jerk loser losers moron morons "
    "stupid",
    "contempt": "despicable disgusting pathetic repulsive revolting useless vile worthless",
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucker fucking shit",
}

# Abusive English phrases, matched against the lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|joke|pig)\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"\b(?:will|'ll|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"\b(?:kill yourself|drop dead|hope you die|you (?:should|deserve to) die)\b",
    "masked_profanity": r"\b(?:f[*#@]+(?:ck|k)(?:ing)?|sh[*#@!1]t|b[*#@!1]tch)\b",
}

# Prefix lengths in bytes used as stems, to match word forms missing from the labelled data.
STEM_BYTES = range(3, 9)
MAX_MINED_TERMS = 20_000

# A mined term needs this precision; its log-likelihood ratio classifies it as strong or weak.
_MIN_PRECISION = 0.8
_STRONG, _WEAK = 16.0, 8.0
_MINED_LEXICON_NAMES = ["strong_words", "weak_words", "strong_stems", "weak_stems"]
_LEXICON_NAMES = [*LEXICONS, *_MINED_LEXICON_NAMES]

# Each group has two voters: one fires on any match, the other on frequent matches.
_LEXICON_GROUPS = {
    "abuse": list(LEXICONS),
    **{name: [name] for name in _MINED_LEXICON_NAMES},
    "trusted": [*LEXICONS, "strong_words", "strong_stems"],
}
VOTERS = [
    *LEXICONS,
    *PATTERNS,
    *_LEXICON_GROUPS,
    *(f"many_{name}" for name in _LEXICON_GROUPS),
]
_DENSE_SHARE = 0.005


@dataclass(frozen=True)
class TermIndex:
    """Sorted term `hashes`, each with a bitmask in `lists` of the lexicons that contain it."""

    hashes: np.ndarray
    lists: np.ndarray

    @classmethod
    def of(cls, entries: list[tuple[int, str]]) -> "TermIndex":
        mask_by_hash = {0: 0}
        for term, name in entries:
            mask_by_hash[term % 2**64] = mask_by_hash.get(
                term % 2**64, 0
            ) | 1 << _LEXICON_NAMES.index(name)
        hashes, masks = zip(*sorted(mask_by_hash.items()))
        return cls(np.array(hashes, np.uint64), np.array(masks, np.uint16))

    def find(self, terms: np.ndarray) -> np.ndarray:
        prefilter = np.zeros(2**18, bool)
        prefilter[self.hashes >> 46] = True
        candidates = np.flatnonzero(prefilter[(terms >> 46).view(np.int64)])
        positions = np.searchsorted(self.hashes, terms[candidates], "right") - 1
        masks = np.zeros(len(terms), np.uint16)
        masks[candidates] = self.lists[positions] * (
            self.hashes[positions] == terms[candidates]
        )
        return masks


@dataclass(frozen=True)
class Voters:
    words: TermIndex
    stems: TermIndex

    def listed_words(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's token hashes and, per token, a bitmask of the matching lexicons."""
        tokens = tokenize_words_and_symbols(texts)
        token_hashes = tokens.hashes()
        masks = self.words.find(token_hashes.values)
        for size in STEM_BYTES:
            masks |= self.stems.find(tokens.stems(size).values)
        return token_hashes, Ragged(masks, token_hashes.offsets)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a vote matrix with one row per text and one column per entry in `VOTERS`."""
        _, masks = self.listed_words(texts)
        lowercased = pc.utf8_lower(texts).fill_null("")
        matches = [
            pc.match_substring_regex(lowercased, pattern)
            for pattern in PATTERNS.values()
        ]
        hits = count_group_hits(masks)
        dense_threshold = np.maximum(2, _DENSE_SHARE * masks.sizes)
        lexicon_votes = [_count_lexicon_hits(masks, [name]) > 0 for name in LEXICONS]
        return np.stack(
            [*lexicon_votes, *matches, *(hits > 0), *(hits >= dense_threshold)], axis=1
        )


def mine_voters(labelled_df: DataFrame) -> Voters:
    """Extend the built-in lexicons with terms that predict `label` 1 in a bounded text sample."""
    builtin = tokenize_words_and_symbols(pa.array(LEXICONS.values())).hashes()
    words = [
        (int(term), _LEXICON_NAMES[index])
        for term, index in zip(builtin.values, builtin.owners)
    ]
    stems = []
    for term, is_stem, ratio in _find_discriminative_terms(labelled_df):
        name = ("strong" if ratio >= _STRONG else "weak") + (
            "_stems" if is_stem else "_words"
        )
        (stems if is_stem else words).append((term, name))
    return Voters(TermIndex.of(words), TermIndex.of(stems))


def count_group_hits(masks: Ragged) -> np.ndarray:
    """Count the matching tokens in each text for every lexicon group."""
    return np.stack(
        [_count_lexicon_hits(masks, names) for names in _LEXICON_GROUPS.values()]
    )


def _count_lexicon_hits(masks: Ragged, names: list[str]) -> np.ndarray:
    hits = np.flatnonzero(
        masks.values & sum(1 << _LEXICON_NAMES.index(name) for name in names)
    )
    return np.diff(np.searchsorted(hits, masks.offsets))


def _find_discriminative_terms(labelled_df: DataFrame) -> list[tuple[int, bool, float]]:
    """Return words and stems found mostly in toxic texts, with their log-likelihood ratios."""
    with Workspace(labelled_df.sparkSession, "lexicon") as scratch:
        texts = scratch.materialize(_deduplicate_by_minhash(labelled_df))
        length = F.length("text")
        prior = texts.agg(
            F.try_divide(F.sum(length * F.col("label")), F.sum(length))
        ).first()[0]
        if not prior or prior == 1:
            return []
        term_hashes = make_text_udf(_extract_term_hashes, "array<array<long>>")("text")
        terms = texts.select(
            "label", F.posexplode(term_hashes).alias("is_stem", "terms")
        )
        terms = terms.select("label", "is_stem", F.explode("terms").alias("term"))
        precision = F.avg("label")
        toxic_llr = precision * F.log(precision / prior)
        clean_llr = F.zeroifnull((1 - precision) * F.log((1 - precision) / (1 - prior)))
        scored = terms.groupBy("term", "is_stem").agg(
            (F.count("*") * (toxic_llr + clean_llr)).alias("ratio"),
            (precision >= max(_MIN_PRECISION, prior)).alias("precise"),
        )
        selected = scored.filter(F.col("precise") & (F.col("ratio") >= _WEAK)).drop(
            "precise"
        )
        return selected.orderBy(F.desc("ratio"), "term", "is_stem").take(
            MAX_MINED_TERMS
        )


def _extract_term_hashes(texts: pa.Array) -> pa.Array:
    """Return, per text, the hashes of its distinct tokens and of all their stems."""
    tokens = tokenize_words_and_symbols(texts)
    token_hashes = tokens.hashes()
    stems = np.stack(
        [tokens.stems(size).values.view(np.int64) for size in STEM_BYTES], axis=1
    )
    rows = []
    for row in range(token_hashes.rows):
        distinct, first_indices = np.unique(
            token_hashes.row(row).view(np.int64), return_index=True
        )
        row_stems = stems[token_hashes.offsets[row] + first_indices]
        rows.append([distinct, row_stems[row_stems != 0]])
    return pa.array(rows, pa.list_(pa.list_(pa.int64())))


def _deduplicate_by_minhash(labelled_df: DataFrame, num_hashes: int = 4) -> DataFrame:
    """Deduplicate texts sharing a label and a MinHash value so copies don't inflate term counts."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_minhashes(build_shingle_sets(texts, 5), num_hashes).tolist(),
            pa.list_(pa.int64()),
        )

    keyed = labelled_df.select(
        F.xxhash64("text", "label").alias("key"), "text", "label"
    )
    signature = make_text_udf(compute_signatures, "array<long>")("text").alias(
        "signature"
    )
    representatives = keyed.select(F.struct("key", signature).alias("one"), "label")
    for index in range(num_hashes):
        representatives = representatives.groupBy(
            "label", F.col("one.signature")[index]
        ).agg(F.min("one").alias("one"))
    selected = keyed.join(
        F.broadcast(representatives.select("one.key")), "key", "left_semi"
    )
    return selected.dropDuplicates(["key"])
