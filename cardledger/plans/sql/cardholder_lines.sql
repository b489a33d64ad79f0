-- Users-export lines after merging equal lines and numbering new sign-ups, parsed, with the first rule each breaks.
WITH merged AS (
    SELECT user_id, person, current_age, retirement_age, birth_year, birth_month, gender, address, apartment,
           city, state, zipcode, latitude, longitude, per_capita_income_zipcode, yearly_income_person,
           total_debt, fico_score, num_credit_cards, min(struct_pack(source_file := source_file, line_no := line_no)) AS first_line
    FROM cardholders WHERE user_id IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT * EXCLUDE (first_line), first_line.source_file AS source_file, first_line.line_no AS line_no FROM merged
    UNION ALL
    SELECT (SELECT coalesce(max(user_id), -1) FROM cardholders) + row_number() OVER (ORDER BY source_file, line_no) AS user_id,
           person, current_age, retirement_age, birth_year, birth_month, gender, address, apartment,
           city, state, zipcode, latitude, longitude, per_capita_income_zipcode, yearly_income_person,
           total_debt, fico_score, num_credit_cards, source_file, line_no
    FROM cardholders WHERE user_id IS NULL
),
parsed AS (
    SELECT source_file, line_no, user_id,
           CASE WHEN person IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN 'nan' ELSE person END AS person, current_age, retirement_age,
           CASE WHEN regexp_full_match(birth_year, '[0-9]{4}') AND birth_year <> '0000'
                THEN make_date(CAST(birth_year AS INT), 2, 1) END AS birth_year,
           CASE WHEN regexp_full_match(birth_month, '(0?[1-9]|1[0-2])')
                THEN make_date(2019, CAST(birth_month AS INT), 1) END AS birth_month,
           CASE WHEN gender IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN 'nan' ELSE gender END AS gender, CASE WHEN address IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN 'nan' ELSE address END AS address,
           TRY_CAST(CASE WHEN apartment IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE apartment END AS DOUBLE) AS apartment,
           CASE WHEN apartment IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE apartment END AS apartment_text,
           CASE WHEN city IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN 'nan' ELSE city END AS city, CASE WHEN state IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN 'nan' ELSE state END AS state,
           CASE WHEN regexp_full_match(CASE WHEN zipcode IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE zipcode END, '\s*[+-]?[0-9]+(\.0*)?\s*')
                THEN TRY_CAST(regexp_extract(CASE WHEN zipcode IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE zipcode END, '^\s*([+-]?[0-9]+)', 1) AS INT) END AS zipcode,
           latitude, longitude,
           CASE WHEN per_capita_income_zipcode IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN 'nan' ELSE per_capita_income_zipcode END AS per_capita_income_zipcode,
           CASE WHEN yearly_income_person IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN 'nan' ELSE yearly_income_person END AS yearly_income_person,
           CASE WHEN total_debt IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN 'nan' ELSE total_debt END AS total_debt, fico_score, num_credit_cards
    FROM numbered
),
flagged AS (
    SELECT parsed.*,
           count(*) OVER (PARTITION BY user_id) AS id_lines,
           (user_id IS NULL OR current_age IS NULL OR retirement_age IS NULL OR birth_year IS NULL
            OR birth_month IS NULL OR zipcode IS NULL OR latitude IS NULL OR longitude IS NULL
            OR fico_score IS NULL OR num_credit_cards IS NULL
            OR person IS NULL OR gender IS NULL OR address IS NULL OR city IS NULL OR state IS NULL
            OR per_capita_income_zipcode IS NULL OR yearly_income_person IS NULL OR total_debt IS NULL
            OR (apartment_text IS NOT NULL AND apartment IS NULL)) AS unparsed,
           (length(person) > 100 OR length(gender) > 100 OR length(address) > 100 OR length(city) > 100
            OR length(state) > 100 OR length(per_capita_income_zipcode) > 100
            OR length(yearly_income_person) > 100 OR length(total_debt) > 100) AS too_long
    FROM parsed
)
SELECT flagged.*,
       CASE WHEN id_lines > 1 THEN 'duplicate user_id' WHEN unparsed THEN 'missing value'
            WHEN too_long THEN 'too long' END AS reason
FROM flagged
