-- uses: product_contacts
WITH reachable AS (
    SELECT
        nom_fournisseur,
        email,
        count(DISTINCT ref_produits) AS absent_products,
        min(c.contact_no) AS contact_no,
        first(contact_name ORDER BY c.contact_no, ref_produits) AS contact_name,
        first(languages ORDER BY c.contact_no, ref_produits) AS languages
    FROM product_contacts c
    WHERE status = 'ABSENT'
        AND email LIKE '_%@_%' AND email NOT LIKE '%@%@%' AND email NOT LIKE '% %'
    GROUP BY nom_fournisseur, email
)
SELECT * FROM reachable
UNION ALL
SELECT nom_fournisseur, '', count(*), NULL, NULL, NULL
FROM product_master ANTI JOIN reachable USING (nom_fournisseur)
WHERE status = 'ABSENT' AND nom_fournisseur IS NOT NULL
GROUP BY nom_fournisseur
