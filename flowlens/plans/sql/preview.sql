-- uses: chronological
SELECT * FROM chronological WHERE place <= 5
