-- Each product's value for every header that requests fill in advance.
SELECT ref_produits, nom_fournisseur, field_name, cell
FROM product_master
UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
    entreprise AS 'Entreprise',
    nom_du_produit AS 'NomProduit',
    pays_de_confection_ou_finition AS 'PaysConfectionFinition',
    node_name AS 'Marque',
    reference_modele_pour_fournisseur AS 'ReferenceProduit',
    url_photo AS 'URLPhotoProduit',
    presence_substances_dangereuses AS 'SubstancesDangereuses',
    emballage__recyclabilite AS 'EmballageRecyclabilite',
    emballage__presence_substances_dangereuses AS 'EmballageSubstancesDangereuses',
    informations_supplementaires_fournisseur AS 'InformationsSupplementaires',
    ean_uvc AS 'EAN',
    collection AS 'Collection',
    description AS 'Description',
    commentaires AS 'Commentaires'
))
UNION ALL
SELECT ref_produits, nom_fournisseur, 'RetailerReference', ref_produits FROM product_master
