"""DuckDB SQL for the word reports."""


def explode_words_sql(table: str) -> str:
    """Build a query that explodes ``text`` into one row per ``word``, with its line number and position in the line."""
    return rf"""
        SELECT * EXCLUDE (line), unnest(string_split(rtrim(line, ' '), ' ')) AS word,
               generate_subscripts(string_split(rtrim(line, ' '), ' '), 1) AS place
        FROM (SELECT * EXCLUDE (text), unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line,
                     generate_subscripts(regexp_split_to_array(text, '\r\n|\r|\n'), 1) AS line_place
              FROM {table})
        WHERE line = '' OR rtrim(line, ' ') <> ''
    """


_WORDS = f"({explode_words_sql('corpus_docs')})"

TOKENS = f"""
    SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY line_place, place) - 1)::INT AS pos, word
    FROM {_WORDS}
"""

TERM_FREQUENCIES = f"SELECT doc_id, word, count(*) AS n FROM {_WORDS} GROUP BY ALL"

WORD_COUNT = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY ALL"

CORPUS_WORD_COUNT = f"SELECT corpus, word, count(*) AS n FROM {_WORDS} GROUP BY ALL"

VOCABULARY_STATS = f"""
    SELECT (SELECT count(*) FROM corpus_docs) AS n_docs, coalesce(sum(n), 0)::BIGINT AS n_words,
           count(*) AS distinct_words, (sum(length(word)) // count(*))::BIGINT AS avg_word_length
    FROM ({WORD_COUNT})
"""

CORPUS_WORD_STATS = f"""
    SELECT d.corpus, n_docs, coalesce(sum(n), 0)::BIGINT AS n_words, count(word) AS distinct_words,
           (sum(length(word)) // count(word))::BIGINT AS avg_word_length
    FROM (SELECT corpus, count(*) AS n_docs FROM corpus_docs GROUP BY ALL) d
    LEFT JOIN ({CORPUS_WORD_COUNT}) w ON d.corpus IS NOT DISTINCT FROM w.corpus
    GROUP BY ALL
"""

DOCUMENT_WORD_STATS = f"""
    SELECT doc_id, coalesce(sum(n), 0)::BIGINT AS n_words, count(word) AS distinct_words,
           (sum(length(word)) // count(word))::BIGINT AS avg_word_length, first(word ORDER BY n DESC, word) AS top_word
    FROM documents
    LEFT JOIN (SELECT doc_id, word, count(*) AS n FROM ({explode_words_sql("documents")}) GROUP BY ALL) USING (doc_id)
    GROUP BY doc_id
"""

TOP_WORDS_PER_CORPUS = f"""
    SELECT corpus, (row_number() OVER (PARTITION BY corpus ORDER BY n DESC, word))::INT AS word_rank, word, n
    FROM ({CORPUS_WORD_COUNT}) QUALIFY word_rank <= 20
"""

WORD_LENGTH_HISTOGRAM = f"""
    SELECT length(word)::INT AS word_length, count(DISTINCT word) AS distinct_words, count(*) AS occurrences
    FROM {_WORDS} GROUP BY ALL
"""

VOCABULARY_GROWTH = f"""
    WITH docs AS (SELECT doc_id, make_timestamp(epoch_us(written_at))::DATE AS written_on, text
                  FROM corpus_docs WHERE written_at IS NOT NULL),
         uses AS (SELECT DISTINCT written_on, word, min(written_on) OVER (PARTITION BY word) AS first_on
                  FROM ({explode_words_sql("docs")})),
         days AS (SELECT written_on, count(word) AS distinct_words, count(*) FILTER (first_on = written_on) AS new_words
                  FROM (SELECT DISTINCT written_on FROM docs) LEFT JOIN uses USING (written_on) GROUP BY written_on)
    SELECT *, (sum(new_words) OVER (ORDER BY written_on))::BIGINT AS vocabulary_size FROM days
"""

VOCABULARY_OVERLAP = f"""
    WITH vocabularies AS (SELECT corpus, list(DISTINCT word) AS words FROM {_WORDS} GROUP BY corpus)
    SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, len(list_intersect(a.words, b.words)) AS shared_words,
           shared_words / (len(a.words) + len(b.words) - shared_words) AS shared_fraction
    FROM vocabularies a JOIN vocabularies b ON a.corpus < b.corpus
"""

WORD_COUNT_WITH_LOADS = f"""
    SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs, min(load_no) AS first_load_no
    FROM {_WORDS} GROUP BY word
"""

PREDICTED_CORPUS = f"""
    WITH counts AS (SELECT * FROM ({CORPUS_WORD_COUNT}) WHERE corpus IS NOT NULL),
         classes AS (SELECT corpus, ln(count(*) / sum(count(*)) OVER ()) AS prior,
                            (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.corpus = d.corpus)
                            + (SELECT count(DISTINCT word) FROM counts) AS smoothed_total
                     FROM corpus_docs d WHERE corpus IS NOT NULL GROUP BY corpus),
         known AS (SELECT * FROM ({TERM_FREQUENCIES}) WHERE word IN (SELECT word FROM counts)),
         scores AS (SELECT d.doc_id, k.corpus AS predicted_corpus,
                           prior + coalesce(fsum(t.n * ln((coalesce(c.n, 0) + 1) / smoothed_total)), 0) AS score
                    FROM corpus_docs d CROSS JOIN classes k
                    LEFT JOIN known t ON t.doc_id = d.doc_id
                    LEFT JOIN counts c ON c.corpus = k.corpus AND c.word = t.word
                    GROUP BY d.doc_id, k.corpus, prior)
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, predicted_corpus) = 1
"""
