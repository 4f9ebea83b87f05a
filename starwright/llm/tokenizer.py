"""Loading a trained tokenizer, and encoding words with it inside a task."""

import os

import pyarrow as pa
from tokenizers import Tokenizer

_WORDS_PER_CALL = 10_000


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """The tokenizer in a JSON file of `folder`, by default `$TOKENIZER_DIR`.

    Truncation and padding are switched off. Executors get it by broadcast and need no file.
    """
    tokenizer = Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """The ids of each word on its own."""
    # A task owns one core, so the library must not start threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    parts = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(words), _WORDS_PER_CALL):
        some = words.slice(start, _WORDS_PER_CALL).to_pylist()
        encoded = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        parts.append(pa.array([word.ids for word in encoded], parts[0].type))
    return pa.concat_arrays(parts)
