-- City names spelled several ways once case, spacing and accents are ignored.
WITH n AS (SELECT customer_state, customer_city,
                  strip_accents(lower(trim(regexp_replace(customer_city, '\s+', ' ', 'g')))) AS normalized
           FROM customer_loads WHERE customer_city IS NOT NULL)
SELECT customer_state, normalized, count(DISTINCT customer_city) AS spellings, count(*) AS rows FROM n GROUP BY 1, 2
HAVING count(DISTINCT customer_city) > 1
