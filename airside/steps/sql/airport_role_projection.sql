-- uses: airport_mentions
SELECT * FROM airport_mentions
