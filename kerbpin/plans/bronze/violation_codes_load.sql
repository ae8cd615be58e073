SELECT sheet_row,
    try_cast(regexp_extract(violation_code, '^ *([0-9]{1,9}) *$', 1) AS INT) AS violation_code,
    description,
    try_cast(regexp_extract(fine_core, '^ *([0-9]{1,9}) *$', 1) AS INT) AS fine_core,
    try_cast(regexp_extract(fine_other, '^ *([0-9]{1,9}) *$', 1) AS INT) AS fine_other
FROM violation_codes
