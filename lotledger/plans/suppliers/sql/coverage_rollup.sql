-- uses: type_categories
WITH memberships AS (
    SELECT
        ref_produits, nom_fournisseur, status,
        coalesce(entreprise, '') AS company,
        unnest(if(len(categories) > 0, categories, ['none'])) AS code
    FROM product_master LEFT JOIN type_categories USING (type_de_produit)
),
levels AS (
    SELECT
        *,
        unnest(['both', 'entreprise', 'category', 'all']) AS level,
        unnest([company, company, '', '']) AS entreprise,
        unnest([code, '', code, '']) AS category
    FROM memberships
)
SELECT
    level, entreprise, category,
    count(DISTINCT ref_produits) AS products,
    count(DISTINCT ref_produits) FILTER (status = 'PRESENT') AS present_products,
    count(DISTINCT ref_produits) FILTER (status = 'ABSENT') AS absent_products,
    count(DISTINCT nom_fournisseur) AS suppliers,
    present_products / products AS coverage
FROM levels
GROUP BY level, entreprise, category
