-- The 100 oldest changed films.
SELECT seq AS rank, id, modified FROM ({{change_order}}) AS o WHERE seq <= 100
