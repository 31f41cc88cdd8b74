-- Each user's filled slots, from their first row.
SELECT user_name,
       list_filter([favourite_1, favourite_2, favourite_3, favourite_4, favourite_5],
                   lambda slot: slot <> '') AS saleyards
FROM favourites
WHERE user_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY line_no) = 1
