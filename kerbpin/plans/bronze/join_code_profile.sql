SELECT 'address' AS side, boroughcode::VARCHAR AS code FROM address_points
UNION
SELECT 'ticket', violation_county FROM tickets
