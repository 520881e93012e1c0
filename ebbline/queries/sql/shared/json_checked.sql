-- The rows of `texts` with `is_json`. DuckDB alone would accept NaN and trailing commas.
json_checked AS (
    SELECT *, coalesce(
        json_valid(json_text)
        AND regexp_matches(json_text, '^\s*[\[{]')
        AND NOT regexp_matches(
            regexp_replace(json_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
        false) AS is_json
    FROM texts
)
