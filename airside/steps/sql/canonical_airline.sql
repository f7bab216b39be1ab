-- uses: dim_airlines
SELECT * FROM dim_airlines
