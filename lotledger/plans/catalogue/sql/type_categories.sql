-- Every product type in the master or the feed with the category codes that it contains.
SELECT
    type_de_produit,
    [
        code FOR code IN ['TLC', 'ABJ', 'EEE', 'EMPAP', 'EA', 'Jouet', 'ASL']
        IF contains(lower(type_de_produit), lower(code))
    ] AS categories
FROM (SELECT type_de_produit FROM product_master UNION SELECT type_de_produit FROM product_feed)
WHERE type_de_produit IS NOT NULL
