"""Definitions of the supplier and product feeds and the product master they are merged into."""

from dataclasses import dataclass

FEED_KEY = "ref_produit"
MASTER_KEY = "ref_produits"
PRESENT, ABSENT = "PRESENT", "ABSENT"
CONTACT_NUMBERS = (1, 2, 3)

# Master columns that are set on insert and never updated by later merges.
INSERT_ONLY_COLUMNS = ("type_de_produit",)

# Sort order of decoded feed rows: delivery time, source file, then position within the file.
FEED_ORDER = ("modified_at", "source_file", "row_id")


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for detecting and parsing a feed type and mapping it to the product master."""

    name: str
    file_marker: str
    encodings: tuple[str, ...]
    columns_read: int
    rejects_garbled_text: bool
    columns: tuple[str, ...]
    master_file_column: str

    @property
    def value_columns(self) -> tuple[str, ...]:
        """The non-key data columns."""
        return tuple(name for name in self.columns if name != FEED_KEY)


def _get_contact_columns(number: int) -> tuple[str, ...]:
    return (
        f"nom_et_role_contact_{number}",
        f"localisationcontact{number}",
        f"email_contact_{number}",
        f"telephone_contact_{number}",
        f"langues_parlees_contact{number}",
    )


SUPPLIER_FEED = FeedSpec(
    name="supplier",
    file_marker="FOURNISSEUR",
    encodings=("cp1252",),
    columns_read=19,
    rejects_garbled_text=False,
    columns=(
        "ref_produit",
        "nom_fournisseur",
        "localisation",
        "type_fournisseur",
        *(name for number in CONTACT_NUMBERS for name in _get_contact_columns(number)),
        "usine",
    ),
    master_file_column="source_file_fournisseur",
)

PRODUCT_FEED = FeedSpec(
    name="product",
    file_marker="PRODUIT",
    encodings=("cp1252", "utf-8"),
    columns_read=33,
    rejects_garbled_text=True,
    columns=(
        "ref_produit",
        "ean_uvc",
        "nom_du_produit",
        "type_de_produit",
        "entreprise",
        "node_name",
        "reference_modele_pour_fournisseur",
        "pays_de_tissagetricotage_ou_piquage",
        "pays_de_teintureimpression_ou_montage",
        "pays_de_confection_ou_finition",
        "recyclabilite",
        "incorporation_matiere_recyclee",
        "presence_substances_dangereuses",
        "nom_des_substances_dangereuses",
        "presence_de_microfibres_plastiques",
        "primes_et_penalites",
        "emballage__recyclabilite",
        "emballage__informations_supplementaires",
        "emballage__incorporation_matiere_recyclee",
        "emballage__presence_substances_dangereuses",
        "emballage__noms_des_substances_dangereuses",
        "url_photo",
        "collection",
        "description",
        "id_certif_1",
        "id_certif_2",
        "id_certif_3",
        "informations_supplementaires_fournisseur",
        "commentaires",
        "row_num",
        "rep_saisie",
        "inactif",
        "code_traitement",
        "column_tag",
    ),
    master_file_column="source_file",
)

# If a file name contains both markers, the first feed takes precedence.
FEEDS = (SUPPLIER_FEED, PRODUCT_FEED)

# Only the product feed populates `ref_produit`, so it shows whether a product row was ever received.
MASTER_COLUMNS = (
    MASTER_KEY,
    *SUPPLIER_FEED.value_columns,
    SUPPLIER_FEED.master_file_column,
    *PRODUCT_FEED.columns,
    PRODUCT_FEED.master_file_column,
    "status",
)
