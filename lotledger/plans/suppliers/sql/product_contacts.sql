-- The three contacts of each product that has a supplier.
SELECT
    nom_fournisseur, ref_produits, status,
    unnest([1, 2, 3]) AS contact_no,
    lower(trim(unnest([email_contact_1, email_contact_2, email_contact_3]), ' ')) AS email,
    unnest([telephone_contact_1, telephone_contact_2, telephone_contact_3]) AS phone,
    unnest([nom_et_role_contact_1, nom_et_role_contact_2, nom_et_role_contact_3]) AS contact_name,
    unnest([langues_parlees_contact1, langues_parlees_contact2, langues_parlees_contact3])
        AS languages
FROM product_master
WHERE nom_fournisseur IS NOT NULL
