-- uses: clean_churn_events
SELECT
    *,
    mentions / sum(mentions) OVER (PARTITION BY word) AS reason_share,
    row_number() OVER (PARTITION BY reason_code ORDER BY mentions DESC, word)::INT AS word_rank
FROM (
    SELECT reason_code, word, count(DISTINCT churn_event_id) AS mentions
    FROM clean_churn_events, unnest(regexp_split_to_array(lower(feedback_text), '\PL+')) AS w (word)
    WHERE trim(feedback_text, ' ') <> 'None' AND word <> ''
    GROUP BY ALL
)
QUALIFY word_rank <= 50
