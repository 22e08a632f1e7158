-- Personal fields still set on accounts erased before (usrname '<id>-PURGED-...').
WITH erased AS (
    SELECT * FROM patron WHERE starts_with(usrname, CAST(id AS VARCHAR) || '-PURGED-')
),
cells AS (
    SELECT id, 'card' AS column_name, card IS NOT NULL AS is_set FROM erased
    UNION ALL SELECT id, 'ident_value', ident_value IS NOT NULL FROM erased
    UNION ALL SELECT id, 'ident_type2', ident_type2 IS NOT NULL FROM erased
    UNION ALL SELECT id, 'ident_value2', ident_value2 IS NOT NULL FROM erased
    UNION ALL SELECT id, 'photo_url', photo_url IS NOT NULL FROM erased
    UNION ALL SELECT id, 'prefix', prefix IS NOT NULL FROM erased
    UNION ALL SELECT id, 'second_given_name', second_given_name IS NOT NULL FROM erased
    UNION ALL SELECT id, 'suffix', suffix IS NOT NULL FROM erased
    UNION ALL SELECT id, 'alias', alias IS NOT NULL FROM erased
    UNION ALL SELECT id, 'guardian', guardian IS NOT NULL FROM erased
    UNION ALL SELECT id, 'pref_prefix', pref_prefix IS NOT NULL FROM erased
    UNION ALL SELECT id, 'pref_first_given_name', pref_first_given_name IS NOT NULL FROM erased
    UNION ALL SELECT id, 'pref_second_given_name', pref_second_given_name IS NOT NULL FROM erased
    UNION ALL SELECT id, 'pref_family_name', pref_family_name IS NOT NULL FROM erased
    UNION ALL SELECT id, 'pref_suffix', pref_suffix IS NOT NULL FROM erased
    UNION ALL SELECT id, 'name_keywords', name_keywords IS NOT NULL FROM erased
    UNION ALL SELECT id, 'email', email IS NOT NULL FROM erased
    UNION ALL SELECT id, 'day_phone', day_phone IS NOT NULL FROM erased
    UNION ALL SELECT id, 'evening_phone', evening_phone IS NOT NULL FROM erased
    UNION ALL SELECT id, 'other_phone', other_phone IS NOT NULL FROM erased
    UNION ALL SELECT id, 'mailing_address', mailing_address IS NOT NULL FROM erased
    UNION ALL SELECT id, 'billing_address', billing_address IS NOT NULL FROM erased
)
SELECT id AS patron_id, column_name FROM cells WHERE is_set
