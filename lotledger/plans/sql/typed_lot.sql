-- The lot that the checks of typed-in rows enter, as it is stored.
FROM lots WHERE false
UNION ALL
VALUES ('C1619', 889, 1619, 'cattle', 57, 'P_JAN', 'P_JAN', 'Angus', 'B', 2, 14, 1023.00, NULL, 56,
    3.17, NULL, 45400.74)
