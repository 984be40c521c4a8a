-- uses: clean_subscriptions
WITH beginnings AS (
    SELECT DISTINCT account_id, start_date AS spell_start
    FROM clean_subscriptions AS s
    WHERE NOT EXISTS (
        FROM clean_subscriptions
        WHERE account_id = s.account_id
            AND start_date < s.start_date AND coalesce(end_date >= s.start_date - 1, true)
    )
),
spells AS (
    SELECT
        s.account_id,
        spell_start,
        if(count(end_date) = count(*), max(end_date), NULL) AS spell_end,
        count(*) AS subscriptions
    FROM clean_subscriptions AS s
    ASOF JOIN beginnings AS b ON s.account_id = b.account_id AND start_date >= spell_start
    GROUP BY ALL
)
SELECT
    account_id,
    (row_number() OVER in_order)::INT AS spell_number,
    spell_start, spell_end, subscriptions,
    (spell_start - lag(spell_end) OVER in_order - 1)::INT AS gap_days
FROM spells
WINDOW in_order AS (PARTITION BY account_id ORDER BY spell_start)
