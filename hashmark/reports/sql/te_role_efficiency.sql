-- uses: receiver_points
SELECT * FROM receiver_points WHERE position = 'TE'
