"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language gets a codeword that differs from every other in about half of its bits, and one
binary classifier per bit is trained on byte n-grams. The predicted language is the one whose
codeword has the lowest loss, with each bit weighted by its accuracy for that language (Escalera et
al., 2008). This tolerates a few bit errors. A text about equally close to two codewords is flagged
as ambiguous.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName
from starwright.llm.linear import (
    FtrlConfig,
    LinearModel,
    SparseRows,
    sample_texts,
    train_linear,
)
from starwright.llm.ragged import Ragged, concat_ranges
from starwright.llm.tasks import Workspace, make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Fibonacci hashing multiplier (2**64 / golden ratio), which spreads n-grams over the features.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_codewords(num_languages: int) -> np.ndarray:
    """Return one +1/-1 Hadamard codeword per language, also using complements above 32 languages."""
    size = 8
    while size < min(num_languages, 32) or 2 * size < num_languages:
        size *= 2
    parity = np.bitwise_count(np.arange(size)[:, None] & np.arange(1, size)) % 2
    codewords = np.where(parity == 0, 1, -1)
    return np.concatenate([codewords, -codewords])[:num_languages]


def decode(
    margins: np.ndarray, codewords: np.ndarray, bit_accuracy: np.ndarray
) -> np.ndarray:
    """Compute each text's language probabilities from the codewords' weighted logistic losses."""
    weights = bit_accuracy / bit_accuracy.mean(axis=1, keepdims=True)
    losses = np.logaddexp(0, -margins) @ (weights * (codewords > 0)).T
    losses += np.logaddexp(0, margins) @ (weights * (codewords < 0)).T
    likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    model: LinearModel
    reliability: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        max_examples: int = 8000,
        ftrl: FtrlConfig = FtrlConfig(
            bits=16, passes_per_mixing=2, examples_per_shard=1000
        ),
    ) -> "LanguageIdentifier":
        """Train on at most `max_examples` rows of `text` and `lang`, balanced across languages.

        Rows with a null id, language or text are skipped, and duplicate examples count once.
        """
        labeled = docs.filter("text IS NOT NULL").select("doc_id", "lang").dropna()
        counts = dict(labeled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        languages = sorted(counts) or [UNDETERMINED]
        codewords = build_codewords(len(languages))

        index = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        rates = [
            max_examples / len(languages) / counts.get(language, 1)
            for language in languages
        ]
        sampled = labeled.filter(
            F.pmod(F.hash("doc_id"), F.lit(2**30)) < 2**30 * F.lit(rates)[index]
        )
        bit_strings = F.lit(
            [
                "".join("1" if bit > 0 else "0" for bit in codeword)
                for codeword in codewords
            ]
        )
        targets = F.split(bit_strings[index], "").cast("array<double>").alias("targets")
        with Workspace(docs.sparkSession, "languages") as workspace:
            examples = sample_texts(docs, sampled, max_examples)
            examples = workspace.materialize(
                examples.select("text", index.alias("index"), targets)
            )
            model = train_linear(
                examples, byte_ngrams, ftrl, outputs=codewords.shape[1]
            )
            return cls(
                languages, model, _estimate_bit_accuracy(model, examples, codewords)
            )

    def identify(self, text: ColumnOrName, min_lead: float = 0.2) -> Column:
        """Classify the whole text and return a struct of `lang`, `score` (0 to 1) and `ambiguous`.

        A text is ambiguous if its top two scores differ by less than `min_lead`; ties are broken by
        language name. A null text or one without letters is "und" with score 0, and ambiguous.
        The same applies to every text if the training set was empty.
        """
        languages = self.languages
        model = self.model
        bit_accuracy = self.reliability
        codewords = build_codewords(len(languages))
        labels = pa.array([*languages, UNDETERMINED])

        def predict_language(texts: pa.Array) -> pa.Array:
            probs = decode(model.margins(texts), codewords, bit_accuracy)
            is_scorable = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            is_scorable = np.asarray(is_scorable) & (languages != [UNDETERMINED])
            second, best = np.sort(
                np.pad(probs * is_scorable[:, None], [(0, 0), (1, 0)])
            )[:, -2:].T
            language = labels.take(
                np.where(is_scorable, probs.argmax(axis=1), len(codewords))
            )
            fields = [language, best, best - second < max(min_lead, math.ulp(0))]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "ambiguous"])

        return make_text_udf(
            predict_language, "lang string, score double, ambiguous boolean"
        )(text)


def byte_ngrams(texts: pa.Array, bits: int) -> SparseRows:
    """Build hashed features from the 2-gram and 4-gram ending at each byte of the lowercased text."""
    data = Ragged.of_bytes(pc.utf8_lower(texts))
    padded = np.concatenate([np.zeros(3, np.uint8), data.values])
    fourgrams = np.ndarray(len(data.values), ">u4", padded, strides=1).astype(np.uint64)
    prefix_sizes = np.minimum(data.sizes, 3)
    fourgrams[concat_ranges(data.offsets[:-1], prefix_sizes)] &= (
        256 ** concat_ranges(1, prefix_sizes) - 1
    ).view(np.uint64)
    ngrams = [
        Ragged(values * _HASH_MULTIPLIER, data.offsets)
        for values in (fourgrams, fourgrams & 0xFFFF)
    ]
    return SparseRows.counting(ngrams, bits).root_shares()


def _estimate_bit_accuracy(
    model: LinearModel, examples: DataFrame, codewords: np.ndarray
) -> np.ndarray:
    """Return the smoothed accuracy of each bit classifier on each language's examples."""

    def predict_bits(texts: pa.Array) -> pa.Array:
        return pa.array((model.margins(texts) > 0).tolist(), pa.list_(pa.bool_()))

    predicted = make_text_udf(predict_bits, "array<boolean>")("text")
    bits = examples.select(
        "index", "targets", F.posexplode(predicted).alias("bit", "is_set")
    )
    is_correct = F.col("is_set") == (F.col("targets")[F.col("bit")] > 0)
    accuracies = bits.groupBy("index", "bit").agg(
        (F.count_if(is_correct) + 1) / (F.count("*") + 2)
    )
    bit_accuracy = np.full(codewords.shape, 0.5)
    for index, bit, accuracy in accuracies.collect():
        bit_accuracy[index, bit] = accuracy
    return bit_accuracy
