-- What raw values mean. A term may use those above it.

CREATE MACRO is_marker(field) AS
    field IN ('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
              'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN');

CREATE MACRO unmarked(field) AS
    CASE WHEN NOT is_marker(field) THEN field END;

CREATE MACRO trimmed(field) AS
    regexp_replace(field, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g');

CREATE MACRO tidy(field) AS
    CASE WHEN NOT is_marker(field) THEN trimmed(field) END;

CREATE MACRO label_of(field) AS
    coalesce(nullif(translate(tidy(field), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), 'UNKNOWN');

CREATE MACRO is_number(field) AS
    regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?');

-- A number is its significant digits times ten to its power.
CREATE MACRO digits_of(field) AS
    replace(regexp_extract(field, '[\d.]+'), '.', '');

CREATE MACRO power_of(field) AS
    coalesce(try_cast(regexp_extract(field, '[eE]([+-]?\d+)', 1) AS DOUBLE), 0)
    - length(regexp_extract(field, '\.(\d+)', 1))
    + length(regexp_extract(digits_of(field), '0*$'));

CREATE MACRO integer_of(field) AS
    CASE
        WHEN NOT regexp_full_match(trimmed(field), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN NULL
        WHEN trim(digits_of(field), '0') = '' THEN 0
        WHEN power_of(field) BETWEEN 0 AND 19 THEN try_cast(
            regexp_extract(trimmed(field), '^-') || trim(digits_of(field), '0') || repeat('0', power_of(field)::INT)
            AS BIGINT)
    END;

CREATE MACRO day_of(field) AS
    CASE
        WHEN regexp_full_match(trimmed(field), '\d\d/\d\d/(19|20)\d\d|(19|20)\d\d-\d\d-\d\d')
        THEN try_strptime(trimmed(field), ['%m/%d/%Y', '%Y-%m-%d'])::DATE
    END;

CREATE MACRO time_parts(field) AS
    [try_cast(part AS BIGINT) FOR part IN string_split(trimmed(field), ':')];

CREATE MACRO time_of(field) AS
    CASE
        WHEN regexp_full_match(trimmed(field), '\d+:\d+(:\d+)?')
            AND time_parts(field)[1] < 24
            AND list_bool_and([coalesce(part < 60, false) FOR part IN time_parts(field)])
        THEN array_to_string([printf('%02d', part) FOR part IN time_parts(field)], ':')
    END;
