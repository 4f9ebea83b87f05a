"""Train and apply a part-of-speech tagger with Spark.

The model is multinomial logistic regression over a word's spelling, case and neighbouring tokens.
It is trained on sentences of `word/TAG` tokens, by default a small hand-tagged English sample; a
treebank in the same format gives a better model. Each text is tagged independently, so inference
runs in a single pass without a shuffle.
"""

from collections import defaultdict
from dataclasses import dataclass
from importlib.resources import files
from itertools import batched

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType

from starwright.operators.constants import constant_array, look_up, look_up_hash
from starwright.plans.texts.counting import PROPER_NOUN_TAGS

# English closed-class words by Penn Treebank tag.
FUNCTION_WORDS = {
    "CC": "and but nor or",
    "DT": "a an each every no some the these this those",
    "IN": "about after as at before by for from if in into of on over than that under with",
    "MD": "can could may might must shall should will would",
    "PRP": "he her him i it me she them they us we you",
    "PRP$": "his its my our their your",
    "RB": "also never not often only then very",
    "TO": "to",
    "VB": "be",
    "VBD": "did had was were",
    "VBP": "am are do have",
    "VBZ": "does has is",
    "WP": "what which who",
}

_LEXICON = {
    word: tag for tag, words in FUNCTION_WORDS.items() for word in words.split()
}
_WORD_PATTERN = r"\p{L}+"
# Keep only the most frequent features to bound model size regardless of the training data.
_MAX_FEATURES = 2**15
# Input columns for each feature template. Trained models identify a template by its index here.
_FEATURE_TEMPLATES = (
    ("word",),
    ("_word_lowered",),
    ("_word_kind",),
    ("_own",),
    ("_word_kind", "_word_end_1"),
    ("_word_kind", "_word_end_2"),
    ("_word_kind", "_word_end_3"),
    ("_word_end_2",),
    ("_own", "_word_end_1"),
    ("_before_lowered",),
    ("_after_lowered",),
    ("_own", "_before_kind"),
    ("_own", "_after_kind"),
    ("_own", "_after_end_2"),
    ("_own", "_word_end_1", "_before_kind"),
    ("_own", "_word_end_1", "_before_end_1"),
)
# Each feature in a chain determines all later ones, so their weights can be summed in advance.
_FEATURE_CHAINS = (
    (0, 1),
    (9,),
    (6, 5, 7),
    (10,),
    (15, 8, 4, 2),
    (12,),
    (14, 11, 3),
    (13,),
)
# With more chains per step, the generated code is too large for the JVM to optimise.
_CHAINS_PER_STEP = 2
_WEIGHTS_TYPE = ArrayType(DoubleType(), containsNull=False)


def extract_word_features(
    texts: DataFrame, *keep_cols: str, column: str = "text"
) -> DataFrame:
    """Return each run of letters as `word`, with its 1-based `position` and features (`clues`)."""
    feature_exprs = (
        F.concat_ws("|", F.lit(str(template_id)), *cols)
        for template_id, cols in enumerate(_FEATURE_TEMPLATES)
    )
    features = F.array(*feature_exprs).alias("clues")
    return _extract_word_attributes(texts, *keep_cols, column=column).select(
        *keep_cols, "position", "word", features
    )


def _extract_word_attributes(
    texts: DataFrame, *keep_cols: str, column: str
) -> DataFrame:
    """Return one row per word with the columns used by the feature templates."""
    tokenized = texts.select(
        *keep_cols,
        F.regexp_extract_all(column, F.lit(_WORD_PATTERN), 0).alias("_words"),
        F.split(column, _WORD_PATTERN).alias("_gaps"),
    )
    exploded = tokenized.select("*", F.posexplode_outer("_words").alias("_at", "word"))
    index = F.col("_at")
    tokens = exploded.filter("word IS NOT NULL").select(
        *keep_cols,
        (index + 1).alias("position"),
        "word",
        F.get("_words", index - 1).alias("earlier"),
        F.get("_gaps", index).alias("gap"),
        F.get("_gaps", index + 1).alias("later_gap"),
        F.get("_words", index + 1).alias("later"),
    )
    with_context = tokens.withColumns(
        {
            "before": _neighbour_token("gap", "earlier"),
            "after": _neighbour_token("later_gap", "later"),
        }
    ).drop("earlier", "gap", "later_gap", "later")
    token_cols = ("word", "before", "after")
    lowercased = _add_codegen_barrier(with_context).withColumns(
        {f"_{name}_lowered": F.lower(name) for name in token_cols}
    )
    token_classes = {
        f"_{name}_kind": _kind(texts.sparkSession, name) for name in token_cols
    }
    suffixes = {
        f"_{name}_end_{length}": F.substring(f"_{name}_lowered", -length, length)
        for name, length in (
            ("word", 1),
            ("word", 2),
            ("word", 3),
            ("before", 1),
            ("after", 2),
        )
    }
    # Capitalisation is a weak signal for sentence-initial words, so give them separate classes.
    word_class = F.col("_word_kind")
    positional_class = F.when(
        F.col("before") == ".", F.concat(word_class, F.lit(" first"))
    ).otherwise(word_class)
    with_attributes = _add_codegen_barrier(
        _add_codegen_barrier(lowercased).withColumns(token_classes)
    ).withColumns({**suffixes, "_own": positional_class})
    return _add_codegen_barrier(with_attributes.drop("before", "after"))


def _add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op explode that prevents Spark from collapsing adjacent projections.

    Otherwise, the generated tagging code is too large to JIT-compile and runs several times slower.
    """
    return df.select("*", F.explode(F.lit([0])).alias("_once")).drop("_once")


def _neighbour_token(separator_col: str, word_col: str) -> Column:
    """Return the adjacent word, or a marker for a text boundary, punctuation or digits."""
    return (
        F.when(F.isnull(word_col), ".")
        .when(F.col(separator_col) == " ", F.col(word_col))
        .when(F.col(separator_col).rlike(r"[.!?\n]"), ".")
        .when(F.col(separator_col).rlike(r"\A ?['’] ?\z"), "'")
        .when(F.col(separator_col).rlike(r"\d"), "0")
        .when(F.col(separator_col).rlike(r"[,;:]"), ",")
        .otherwise(F.col(word_col))
    )


def _kind(spark: SparkSession, token_col: str) -> Column:
    """Return the tag of a function word, a marker unchanged, or the case of any other word."""
    token = F.col(token_col)
    lowercased = F.col(f"_{token_col}_lowered")
    lexicon_tag = look_up(
        spark, lowercased, _LEXICON, MapType(StringType(), StringType())
    )
    return (
        F.when(lowercased.isin(*_LEXICON), lexicon_tag)
        .when(F.contains(F.lit(".'0,"), token), token)
        .when((token == lowercased) | (F.ascii(token) == F.ascii(lowercased)), "small")
        .otherwise("capital")
    )


def _parse_feature(feature: Column, template_id: int) -> dict[str, Column]:
    """Parse a feature string into its template's input columns."""
    parts = F.split(feature, r"\|")
    return {
        name: F.get(parts, index)
        for index, name in enumerate(_FEATURE_TEMPLATES[template_id], 1)
    }


def _hash_feature_chain(feature: Column, chain: tuple[int, ...]) -> Column:
    """Derive the 64-bit hash of every feature in a chain from its first feature string."""
    attributes = _parse_feature(feature, chain[0])
    if "word" in attributes:
        attributes["_word_lowered"] = F.lower(attributes["word"])
    if "_word_end_3" in attributes:
        attributes["_word_end_2"] = F.substring(attributes["_word_end_3"], -2, 2)
    if "_own" in attributes:
        attributes["_word_kind"] = F.substring_index(attributes["_own"], " ", 1)
    return F.array(
        *(
            F.xxhash64(*(attributes[name] for name in _FEATURE_TEMPLATES[template_id]))
            for template_id in chain
        )
    )


def parse_tagged_sentences(
    sentences: DataFrame, *keep_cols: str, column: str = "text"
) -> DataFrame:
    """Parse lines like `Bill/NNP left/VBD .` into `extract_word_features` rows with a `tag`.

    Lines that start with `#` are comments. Each run of letters in a token gets the token's tag.
    """
    tokens = F.split(column, r"\s+")
    untagged_tokens = F.transform(
        tokens, lambda token: F.regexp_replace(token, r"/[^/]+\z", "")
    )

    def extract_tags(token: Column, untagged_token: Column) -> Column:
        word_count = F.regexp_count(untagged_token, F.lit(_WORD_PATTERN))
        return F.array_repeat(F.substring_index(token, "/", -1), word_count)

    parsed = sentences.filter(~F.col(column).startswith("#")).select(
        *keep_cols,
        F.array_join(untagged_tokens, " ").alias("text"),
        F.flatten(F.zip_with(tokens, untagged_tokens, extract_tags)).alias("tags"),
    )
    words = extract_word_features(parsed, *keep_cols, "tags")
    return words.withColumn("tag", F.element_at("tags", F.col("position"))).drop("tags")


@dataclass(frozen=True)
class Tagger:
    """A trained tagger. Use `model.save` and `PipelineModel.load` to reuse it across jobs."""

    model: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame) -> "Tagger":
        """Train on word features labelled with a `tag`."""
        stages = [
            StringIndexer(
                inputCol="tag", outputCol="label", stringOrderType="alphabetAsc"
            ),
            CountVectorizer(
                inputCol="clues", outputCol="features", vocabSize=_MAX_FEATURES
            ),
            LogisticRegression(
                regParam=1e-4, standardization=False, maxIter=40, probabilityCol=""
            ),
        ]
        return cls(Pipeline(stages=stages).fit(examples))

    @classmethod
    def for_english(cls, spark: SparkSession) -> "Tagger":
        """Train on the hand-tagged sentences bundled with the library."""
        lines = (
            files(__package__)
            .joinpath("tagged_english.txt")
            .read_text("utf-8")
            .splitlines()
        )
        return cls.train(
            parse_tagged_sentences(
                spark.createDataFrame(pa.table({"text": lines})).coalesce(1)
            )
        )

    def tag_words(self, words: DataFrame) -> DataFrame:
        """Replace each word's features (`clues`) with its predicted `tag`."""
        features = (
            _parse_feature(F.get("clues", template_id), template_id)
            for template_id in range(len(_FEATURE_TEMPLATES))
        )
        feature_hashes = [F.xxhash64(*attributes.values()) for attributes in features]
        return self._tagged(words, words.drop("clues").columns, feature_hashes)

    def tag_texts(
        self, texts: DataFrame, *keep_cols: str, column: str = "text"
    ) -> DataFrame:
        """Return one row per word with `keep_cols`, `position`, `word` and the predicted `tag`.

        Words excluded by a filter on columns other than `tag` are not scored, but remain as context.
        """
        words = _extract_word_attributes(texts, *keep_cols, column=column)
        feature_hashes = [F.xxhash64(*cols) for cols in _FEATURE_TEMPLATES]
        return self._tagged(words, [*keep_cols, "position", "word"], feature_hashes)

    def _tagged(
        self, words: DataFrame, keep_cols: list[str], feature_hashes: list[Column]
    ) -> DataFrame:
        """Predict the same tags as `model.transform` without per-word feature strings or vectors."""
        spark = words.sparkSession
        intercepts, weights_by_template = self._weights(spark)
        zeros = constant_array(spark, [0.0] * len(intercepts), _WEIGHTS_TYPE)
        weight_cols = {chain: f"_weights_{chain[0]}" for chain in _FEATURE_CHAINS}

        def look_up_weights(chain: tuple[int, ...]) -> Column:
            lookups = (
                look_up_hash(
                    spark,
                    F.col(f"_code_{template_id}"),
                    weights_by_template[template_id],
                    _WEIGHTS_TYPE,
                )
                for template_id in chain
            )
            # The empty array is never reached; it lets Spark skip null checks on the result.
            return F.coalesce(*lookups, zeros, F.array())

        hash_cols = (
            feature_hash.alias(f"_code_{template_id}")
            for template_id, feature_hash in enumerate(feature_hashes)
        )
        df = _add_codegen_barrier(words.select(*keep_cols, *hash_cols))
        for batch in batched(_FEATURE_CHAINS, _CHAINS_PER_STEP):
            df = _add_codegen_barrier(
                df.withColumns(
                    {weight_cols[chain]: look_up_weights(chain) for chain in batch}
                )
            )
        scores = [
            F.expr(" + ".join(f"{name}[{label}]" for name in weight_cols.values()))
            + intercept
            for label, intercept in enumerate(intercepts)
        ]
        best_index = F.array_position(F.array(*scores), F.greatest(*scores)).cast("int")
        tag = F.element_at(F.lit(list(self.model.stages[0].labels)), best_index).alias(
            "_tag"
        )
        # The explode blocks predicate pushdown on the tag, which would recompute the scores.
        return df.select(*keep_cols, tag).select(
            *keep_cols, F.explode(F.array("_tag")).alias("tag")
        )

    def _weights(
        self, spark: SparkSession
    ) -> tuple[list[float], dict[int, dict[int, list]]]:
        """Return per-tag intercepts and cumulative chain weights by template ID and feature hash."""
        _, vectorizer, classifier = self.model.stages
        features = vectorizer.vocabulary
        coefficients = classifier.coefficientMatrix.toArray()
        template_ids = [int(feature.partition("|")[0]) for feature in features]
        subchains = {
            template_id: chain[index:]
            for chain in _FEATURE_CHAINS
            for index, template_id in enumerate(chain)
        }
        hash_exprs = (
            F.when(
                F.col("number") == template_id,
                _hash_feature_chain(F.col("clue"), chain),
            )
            for template_id, chain in subchains.items()
        )
        vocabulary = spark.createDataFrame(
            pa.table({"clue": features, "number": template_ids})
        )
        hashed_features = vocabulary.select("number", F.coalesce(*hash_exprs)).collect()
        feature_weights = {
            (template_id, hashes[0]): weights
            for (template_id, hashes), weights in zip(hashed_features, coefficients.T)
        }
        # In binary classification, Spark scores only the second class; the first is fixed at zero.
        padding = [0.0] * (classifier.numClasses - len(coefficients))
        weights_by_template = defaultdict(dict)
        for template_id, hashes in hashed_features:
            weights = sum(
                feature_weights.get(feature, 0.0)
                for feature in zip(subchains[template_id], hashes)
            )
            weights_by_template[template_id][hashes[0]] = padding + weights.tolist()
        return (
            padding + classifier.interceptVector.toArray().tolist(),
            weights_by_template,
        )


def count_proper_nouns(
    texts: DataFrame, column: str = "text", tagger: Tagger | None = None
) -> DataFrame:
    """Count proper nouns by `word` and `tag`, using the English tagger by default."""
    tagged = (tagger or Tagger.for_english(texts.sparkSession)).tag_texts(
        texts, column=column
    )
    proper_nouns = tagged.filter(F.col("tag").isin(*PROPER_NOUN_TAGS))
    return proper_nouns.groupBy("word", "tag").agg(F.count("*").alias("occurrences"))
