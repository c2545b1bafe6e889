WITH texts AS (
    UNPIVOT (SELECT customer_id, customer_name, legal_name, address FROM customers)
    ON customer_name, legal_name, address INTO NAME field VALUE garbled
),
repaired AS (
    SELECT *, list_reduce(
        list_prepend(garbled, string_split('áéíóúñÁÉÍÓÚÑ', '')),
        lambda text, letter: replace(text, chr(195) || chr(unicode(letter) - 64), letter)
    ) AS clean
    FROM texts
)
SELECT customer_id, max(clean) FILTER (field = 'customer_name') AS customer_name,
       max(clean) FILTER (field = 'legal_name') AS legal_name, max(clean) FILTER (field = 'address') AS address,
       sum(length(garbled) - length(clean))::BIGINT AS repairs
FROM repaired GROUP BY ALL
