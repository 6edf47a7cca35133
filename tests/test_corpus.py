import pytest

from tallyflow.plans import corpus
from tests.compare import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", [
    (corpus.word_count, corpus.WORD_COUNT_SQL, False),
    (corpus.frequent_words, corpus.FREQUENT_WORDS_SQL, True),
    (corpus.top_words, corpus.TOP_WORDS_SQL, True),
    (corpus.word_count_per_file, corpus.WORD_COUNT_PER_FILE_SQL, False),
    (corpus.line_distinct_words, corpus.LINE_DISTINCT_WORDS_SQL, False),
    (corpus.distinct_word_total, corpus.DISTINCT_WORD_TOTAL_SQL, False),
])
def test_matches_sql(spark, data_root, sf, job, sql, ordered):
    folder = f"{data_root}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql, ordered)


def test_approx_words_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.word: r.cnt for r in corpus.word_count(spark, folder).collect()}
    est = corpus.approx_distinct_words(spark, folder).first()[0]
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    top = corpus.approx_top_words(spark, folder).collect()
    assert len(top) == 10 and len({r.word for r in top}) == 10
    for r in top:
        assert abs(r.cnt_est - exact[r.word]) <= 0.001 * n
        assert exact[r.word] >= c10 - 0.002 * n


def test_counts_words_of_text_files(spark, tmp_dir):
    # All three line ends, an empty line, a line of spaces and a last line without an end.
    for name, data in (("one.txt", b"a  b\r\na\rb\n\n   \n"), ("two.txt", b"a b ")):
        with open(f"{tmp_dir}/{name}", "wb") as file:
            file.write(data)
    found = {r.word: r.cnt for r in corpus.text_file_word_count(spark, tmp_dir).collect()}
    assert found == {"a": 3, "b": 3, "": 2}
