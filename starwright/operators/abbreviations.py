"""Dictionary encoding of long, repeated strings, such as user agents, to reduce shuffle size."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from starwright.operators.constants import constant_array, look_up

# Sample and dictionary size limits. They affect only the compression ratio, not correctness.
_SAMPLE_ROWS = 20_000
_MAX_TEXTS = 4096
_MAX_TEXT_BYTES = 512

# Marks values that are not in the dictionary so they cannot be mistaken for codes.
_LITERAL_PREFIX = "="


@dataclass(frozen=True)
class Abbreviations:
    """Per-column dictionaries of frequent strings. Lossless: other values are kept in full."""

    texts: Mapping[str, list[str]]

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "Abbreviations":
        """Build dictionaries from the first rows of `df`, which should be a direct file scan."""
        sample = df.select(
            *(
                F.when(F.octet_length(name) <= _MAX_TEXT_BYTES, F.col(name))
                for name in columns
            )
        ).take(_SAMPLE_ROWS)

        def get_frequent_values(index: int) -> list[str]:
            counts = Counter(row[index] for row in sample if row[index])
            return [text for text, _ in counts.most_common(_MAX_TEXTS)]

        return cls(
            {name: get_frequent_values(index) for index, name in enumerate(columns)}
        )

    def shorten(self, df: DataFrame) -> DataFrame:
        """Replace frequent strings with codes. The encoding is one-to-one, preserving equality."""

        def encode_column(name: str) -> Column:
            codes = {text: str(index) for index, text in enumerate(self.texts[name])}
            map_type = MapType(StringType(), StringType())
            code = look_up(df.sparkSession, F.col(name), codes, map_type)
            return F.coalesce(code, F.concat(F.lit(_LITERAL_PREFIX), name))

        return df.withColumns({name: encode_column(name) for name in self.texts})

    def restore(self, df: DataFrame) -> DataFrame:
        """Decode the columns encoded by `shorten` back to their original strings."""

        def decode_column(name: str) -> Column:
            texts = constant_array(
                df.sparkSession, self.texts[name], ArrayType(StringType())
            )
            literal = F.when(
                F.col(name).startswith(_LITERAL_PREFIX), F.substr(name, F.lit(2))
            )
            return literal.otherwise(F.get(texts, F.col(name).cast("int")))

        return df.withColumns({name: decode_column(name) for name in self.texts})
