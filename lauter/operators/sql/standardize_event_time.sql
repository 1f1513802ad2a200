WITH parts AS (
    SELECT
        record_id,
        updated_at,
        regexp_extract(
            trim(updated_at, ' '),
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'clock', 'sign', 'hours', 'minutes']
        ) AS part
    FROM bronze_records
),
instants AS (
    SELECT
        record_id,
        updated_at,
        CASE WHEN part.day NOT LIKE '0000%' THEN
            try_cast(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') AS TIMESTAMP)
            - to_hours(coalesce(try_cast(part.sign || part.hours AS BIGINT), 0))
            - to_minutes(coalesce(try_cast(part.sign || part.minutes AS BIGINT), 0))
        END AS utc
    FROM parts
)
SELECT record_id, updated_at, utc AT TIME ZONE 'UTC' AS event_time, CAST(utc AS DATE) AS event_date
FROM instants
