-- The v5 key of each distinct value in spellings(spelling).
SELECT spelling, street_key
FROM (
    SELECT spelling,
        split_part(upper(trim(spelling, ' ')), ' @', 1)
            .regexp_replace('^(NB|SB|EB|WB) ', '')
            .regexp_replace(' (STREET|STRE|STR)$', ' ST')
            .regexp_replace('(?s) AVE(NUE|.)$', ' AVE')
            .regexp_replace(' (PARKWAY|PKY)$', ' PKWY')
            .regexp_replace(' (BOULEVARD|BOULEV|BLV)$', ' BLVD')
            .regexp_replace(' (ROAD|ROA)$', ' RD')
            .regexp_replace(' (EXPRESSWAY|EXP)$', ' EXPY')
            .regexp_replace('^AVENUE ', 'AVE ')
            .regexp_replace('[\pL\p{Nd}_]+', 'a\0z', 'g')
            .replace('aEASTz', 'E')
            .replace('aWESTz', 'W')
            .regexp_replace('[az]', '', 'g')
            .regexp_replace('([0-9])(ST|ND|RD|TH)', '\1', 'g')
            .regexp_replace('[.''/#]', '', 'g')
            .regexp_replace(' +', ' ', 'g') AS tidy,
        CASE WHEN spelling IS NOT NULL THEN trim(tidy, ' ') END AS street_key
    FROM (SELECT DISTINCT spelling FROM spellings)
)
