-- Upper-case county spellings. The fuzzy list is tier 1, silver adds tier 2 and extended tier 3.
SELECT tier, borough, unnest(spellings) AS county
FROM (VALUES
    (1, 'BROOKLYN', ['K', 'BK', 'KINGS']),
    (1, 'MANHATTAN', ['NY', 'MN', 'NEW YORK']),
    (1, 'BRONX', ['BX', 'BRONX']),
    (1, 'QUEENS', ['Q', 'QN', 'QUEENS']),
    (1, 'STATEN ISLAND', ['R', 'ST']),
    (2, 'BROOKLYN', ['BKLYN']),
    (2, 'MANHATTAN', ['MAN']),
    (2, 'BRONX', ['BRON']),
    (2, 'QUEENS', ['QNS']),
    (2, 'STATEN ISLAND', ['RICHMOND']),
    (3, 'BROOKLYN', ['KING']),
    (3, 'MANHATTAN', ['NYK']),
    (3, 'QUEENS', ['QNS.']),
    (3, 'STATEN ISLAND', ['RICH', 'STATEN'])
) AS aliases (tier, borough, spellings)
