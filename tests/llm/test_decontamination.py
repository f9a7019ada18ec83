import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ludolake.llm import queries
from ludolake.llm.decontamination import (
    DecontaminationConfig,
    common_subsequence_weights,
    drop_contaminated,
    find_leaks,
)
from ludolake.llm.latent_space import (
    Passages,
    TfidfSpace,
    compute_idf,
    compute_singular_vectors,
    stored_terms,
)
from ludolake.operators.rows import literal_rows
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples


def items(spark, rows):
    padded = ((*row, None)[:3] for row in rows)
    return literal_rows(spark, padded, "item_id long, text string, answer string")


def perturb_text(text: str, interval: int) -> str:
    words = enumerate(text.split())
    return " ".join(
        generate_text((text, i), 1) if i % interval == 1 else word for i, word in words
    )


def surround_with_text(seed: int, passage: str) -> str:
    return f"{generate_text(('before', seed), 50 + seed % 16)} {passage} {generate_text(('after', seed), 70)}"


def find_leak_pairs(*args) -> set[tuple]:
    return set(collect_sorted_tuples(find_leaks(*args).select("doc_id", "item_id")))


def test_common_subsequence_weights_match_reference_recurrence():
    rng = np.random.default_rng(0)
    texts = rng.integers(0, 5, (40, 14))
    patterns = rng.integers(0, 5, (40, 8))
    expected = []
    for text, pattern in zip(texts, patterns, strict=True):
        dp = np.zeros((len(pattern) + 1, len(text) + 1))
        for i, term in enumerate(pattern):
            for j, word in enumerate(text):
                match_weight = dp[i, j] + (term + 1) * (term == word)
                dp[i + 1, j + 1] = max(dp[i, j + 1], dp[i + 1, j], match_weight)
        expected.append(dp[-1, -1])
    assert (
        common_subsequence_weights(texts, patterns, patterns + 1.0).tolist() == expected
    )


def test_distributed_svd_matches_dense_svd(spark):
    rng = random.Random(0)
    topics = [generate_text(topic, 6).split() for topic in range(5)]
    texts = [
        " ".join(rng.choices(topics[n % 5], k=rng.randint(0, 90))) for n in range(80)
    ]
    batch = pa.record_batch({"terms": stored_terms(to_string_array(texts))})
    (passages,) = Passages.read(iter([batch]))
    rows = passages.terms()[passages.terms().any(axis=1)]
    terms = np.unique(rows)
    counts = (rows[:, :, None] == terms).sum(axis=1) * (terms > 0)
    dense_tfidf = counts * (
        1 + np.log((len(rows) + 1) / (np.count_nonzero(counts, axis=0) + 1))
    )
    dense_tfidf /= np.linalg.norm(dense_tfidf, axis=1, keepdims=True)

    terms_df = spark.createDataFrame(pa.table(batch)).repartition(3)
    idf, passage_cnt = compute_idf(terms_df)
    singular_vectors = compute_singular_vectors(
        terms_df, TfidfSpace(idf, terms), rows[:1], 0.0, 5
    )
    assert passage_cnt == len(rows)
    expected = np.linalg.svd(dense_tfidf, compute_uv=False)[:5]
    assert np.linalg.norm(dense_tfidf @ singular_vectors, axis=0) == pytest.approx(
        expected, rel=0.02
    )


def test_candidate_search_has_high_recall_against_exhaustive_search(spark):
    texts = [generate_text(("item", n), 12 + n % 50) for n in range(150)]
    leaks = [
        surround_with_text(n, perturb_text(texts[n], 3 + n % 4)) for n in range(60)
    ]
    documents = corpus(
        spark, enumerate([*leaks, *(generate_text(n, 150) for n in range(20))])
    )
    benchmark = items(spark, enumerate(texts))
    exhaustive_pairs = find_leak_pairs(
        documents, benchmark, DecontaminationConfig(min_cosine=-1e9)
    )
    actual_pairs = find_leak_pairs(documents, benchmark)
    assert actual_pairs <= exhaustive_pairs <= {(n, n) for n in range(60)}
    assert len(actual_pairs) >= 0.95 * len(exhaustive_pairs) > 50


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = generate_text("question", 30)
    answer = "quartz falcon"
    paraphrase = perturb_text(question, 2)
    passages = [
        f"{paraphrase}? {answer.upper()}.",
        paraphrase,
        answer,
        question.upper(),
    ]
    documents = corpus(
        spark, [(n, surround_with_text(n, text)) for n, text in enumerate(passages)]
    )
    leaks = find_leaks(documents, items(spark, [(7, question, answer)]))
    actual = collect_sorted_tuples(leaks.select("doc_id", "item_id", "answer_found"))
    assert actual == [(0, 7, True), (3, 7, False)]


def test_flags_short_quotation_but_not_shared_phrase(spark):
    words = generate_text("item", 60).split()
    passages = [" ".join(words[20:34]), " ".join(words[20:28])]
    documents = corpus(
        spark, [(n, surround_with_text(n, text)) for n, text in enumerate(passages)]
    )
    assert find_leak_pairs(documents, items(spark, [(7, " ".join(words))])) == {(0, 7)}


def test_flags_short_item_only_near_its_answer_or_as_whole_document(spark):
    question = "Which moon has methane lakes?"
    saying = "still waters run deep"
    texts = [
        surround_with_text(0, f"{question} Titan."),
        question.upper(),
        saying,
        surround_with_text(3, question),
        surround_with_text(4, "Titan has methane lakes"),
        surround_with_text(5, saying),
    ]
    other_items = [(n, generate_text(("item", n), 30)) for n in range(10, 160)]
    benchmark = items(spark, [(7, question, "Titan"), (8, saying), *other_items])
    assert find_leak_pairs(corpus(spark, enumerate(texts)), benchmark) == {
        (0, 7),
        (1, 7),
        (2, 8),
    }


def test_handles_edge_case_rows_and_multi_block_benchmark(spark, as_if_large):
    short_item = generate_text("short item", 9)
    long_item = generate_text("long item", 200)
    halves = " ".join(short_item.split()[:4]), " ".join(short_item.split()[5:])
    clean_rows = [
        *edge_case_rows(),
        (1, f"{generate_text(1, 28)} {halves[0]}"),
        (2, f"{halves[1]} {generate_text(2, 20)}"),
    ]
    contaminated_rows = [
        (9006, short_item),
        (None, surround_with_text(1, short_item)),
        (
            3,
            f"{generate_text('very long', 80_000)} {' '.join(long_item.split()[140:190])}",
        ),
    ]
    unusable_items = [(2, None), (3, ""), (4, "ba do")]
    benchmark = items(
        spark, [(1, short_item), (1, short_item), (None, long_item), *unusable_items]
    )
    documents = with_conflicting_columns(
        corpus(spark, clean_rows + contaminated_rows)
    ).coalesce(1)
    decontaminated = collect_records(
        drop_contaminated(documents, benchmark, DecontaminationConfig(block_passages=8))
    )
    assert_conflicting_columns_preserved(decontaminated)
    row_counts = Counter((row["doc_id"], row["text"]) for row in decontaminated)
    assert row_counts == Counter(row[:2] for row in clean_rows)


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert (
        find_leak_pairs(corpus(spark, []), items(spark, [(1, generate_text(1, 20))]))
        == set()
    )
    assert (
        find_leak_pairs(corpus(spark, [(1, generate_text(1, 20))]), items(spark, []))
        == set()
    )


def test_report_flags_contaminated_document_with_null_id(spark, tmp_path):
    item = generate_text("item", 30)
    documents = corpus(
        spark, [(None, surround_with_text(0, item)), (1, generate_text(1, 90))]
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    items(spark, [(7, item)]).write.parquet(str(tmp_path / "benchmark.parquet"))
    report = queries.benchmark_leaks(spark, str(tmp_path))
    assert collect_sorted_tuples(report.select("doc_id", "contaminated")) == [
        (None, True),
        (1, False),
    ]


def test_report_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, small_store
):
    def normalise(text: str | None) -> str:
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    benchmark_texts = [
        normalise(row["text"]) for row in read_parquet_rows(small_store, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalise(row["text"])
        for row in read_parquet_rows(small_store, "documents")
    }
    expected = [
        (doc_id, any(item in texts[doc_id] for item in benchmark_texts))
        for doc_id in sorted(texts)
    ]
    report = queries.benchmark_leaks(spark, small_store)
    assert collect_sorted_tuples(report.select("doc_id", "contaminated")) == expected
