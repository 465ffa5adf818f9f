-- Game rows of seasons 2022 to 2025, unchanged.
SELECT * FROM games WHERE season BETWEEN 2022 AND 2025
