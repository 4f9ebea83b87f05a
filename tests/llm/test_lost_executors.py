"""Results must remain correct when Spark recomputes part of a shuffle after executor loss."""

from starwright.llm.packing import pack_documents
from starwright.llm.tokenizer import load_tokenizer
from tests.llm.support import make_indexed_corpus, generate_text
from tests.llm.test_repeats import assert_matches_brute_force
from tests.support.frames import collect_sorted_tuples
from tests.test_lost_executors import losses

__all__ = ["losses"]


def test_packing_is_deterministic_across_task_retries(spark, losses):
    def pack():
        docs = make_indexed_corpus(
            spark, [generate_text(n, n % 400) for n in range(1000)]
        ).repartition("doc_id")
        return collect_sorted_tuples(
            pack_documents(docs, load_tokenizer("word_bpe_49k.json"), end_id=1)
        )

    assert pack() == pack() and losses


def test_substring_deduplication_is_exact_after_executor_loss(spark, losses):
    texts = [
        f"{generate_text(n, 20)} {generate_text(n % 7, 50)} {generate_text(-n, 20)}"
        for n in range(7, 200)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200)
    assert losses
