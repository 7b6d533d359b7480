WITH compounds AS (
    SELECT word, lower(front.lemma) AS modifier, lower(back.lemma) AS head, frequency
    FROM (
        SELECT word, frequency, unnest(range(3, length(word) - 2)) AS cut
        FROM (SELECT word, count(*) AS frequency FROM menu_words GROUP BY word)
    )
    JOIN word_forms AS front ON front.form = left(word, cut)
    JOIN word_forms AS back ON back.form = substr(word, cut + 1)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY cut) = 1
)
SELECT *, (sum(frequency) OVER (PARTITION BY head))::BIGINT AS head_frequency FROM compounds
