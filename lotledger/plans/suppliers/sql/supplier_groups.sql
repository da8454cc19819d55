-- uses: product_contacts
WITH RECURSIVE contacts AS (
    SELECT nom_fournisseur, email AS contact FROM product_contacts WHERE email LIKE '%@%'
    UNION
    SELECT nom_fournisseur, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM product_contacts
    WHERE length(digits) >= 8
),
ties AS (
    SELECT DISTINCT a.nom_fournisseur, b.nom_fournisseur AS other
    FROM contacts a JOIN contacts b USING (contact)
),
reach AS (
    SELECT DISTINCT nom_fournisseur AS origin, nom_fournisseur FROM product_contacts
    UNION
    SELECT origin, other FROM reach JOIN ties USING (nom_fournisseur) WHERE other > origin
),
members AS (SELECT nom_fournisseur, min(origin) AS group_name FROM reach GROUP BY ALL),
totals AS (
    SELECT
        group_name,
        count(DISTINCT nom_fournisseur) AS group_size,
        count(*) FILTER (status = 'ABSENT') AS group_absent_products
    FROM members JOIN product_master USING (nom_fournisseur)
    GROUP BY ALL
)
SELECT nom_fournisseur, group_name, group_size, group_absent_products
FROM members JOIN totals USING (group_name)
