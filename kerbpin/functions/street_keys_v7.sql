-- The v7 key of each distinct value in spellings(spelling).
-- Words are wrapped in lower-case letters, so that 'aEASTz' matches only the whole word.
SELECT spelling, street_key
FROM (
    SELECT spelling,
        regexp_replace(upper(trim(spelling, ' ')), '(?s) (@|&|/| AT | CORNER OF | CONER OF ).*', '') AS cut,
        regexp_replace(cut, '^(NB|SB|EB|WB|N/B|S/B|E/B|W/B|NORTHBOUND|SOUTHBOUND|EASTBOUND|WESTBOUND) ', '') AS plain,
        regexp_replace(plain, '^(N/S OF|S/S OF|E/S OF|W/S OF|R/O|C/O|OPP|FRONT OF|REAR OF|F/O|B/O) ', '') AS no_side,
        regexp_replace(no_side, '[\pL\p{Nd}_]+', 'a\0z', 'g') AS words,
        regexp_replace(words, 'a(6|SIXTH)z aAVEz', 'aAVEz OF THE AMERICAS', 'g')
            .replace('a7z aAVEz', 'SEVENTH AVE')
            .replace('a8z aAVEz', 'EIGHTH AVE')
            .regexp_replace('a(EXPRESSWAY|EXP)z', 'EXPY', 'g')
            .replace('aROADz', 'RD')
            .replace('aPLACEz', 'PL')
            .regexp_replace('a(STREET|STRE|STR|SAINT)z', 'ST', 'g')
            .regexp_replace('a(AVENUE|AVEN)z', 'AVE', 'g')
            .regexp_replace('a(PARKWAY|PKY|PK)z', 'PKWY', 'g')
            .regexp_replace('a(BOULEVARD|BOULEV|BLV)z', 'BLVD', 'g')
            .replace('aEASTz', 'E')
            .replace('aWESTz', 'W')
            .replace('aNORTHz', 'N')
            .replace('aSOUTHz', 'S')
            .regexp_replace('[az]', '', 'g')
            .regexp_replace('([0-9])(ST|ND|RD|TH)', '\1', 'g')
            .regexp_replace('[.''/#]', '', 'g')
            .regexp_replace(' +', ' ', 'g') AS tidy,
        trim(tidy, ' ') AS street_key
    FROM (SELECT DISTINCT spelling FROM spellings)
)
