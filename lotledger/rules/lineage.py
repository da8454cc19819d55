"""Rules for how records reference each other across the brewing supply chain."""

from typing import NamedTuple

PACKING_TYPE = "BRASSERIE-COND"


class RewriteRule(NamedTuple):
    """Replace `find` with `replacement` in the fields of a link that contains `guard`."""

    guard: str
    find: str
    replacement: str


def _build_predecessor_rewrites(guard: str) -> list[RewriteRule]:
    return [
        RewriteRule(guard, "C.PredecesseurCelluleOrigine", "CelluleDestination"),
        RewriteRule(guard, "C.Predecesseur", ""),
    ]


def _build_successor_rewrites(guard: str) -> list[RewriteRule]:
    return [
        RewriteRule(guard, "TypeFlux", "C.PredecesseurTypeFlux"),
        RewriteRule(guard, "NumeroFlux", "C.PredecesseurNumeroFlux"),
        RewriteRule(guard, "CelluleDestination", "C.PredecesseurCelluleOrigine"),
    ]


# Rules that map each record type's field names to the corresponding names on the linked record.
# They are applied in order and are cumulative. Trailing spaces are part of the output text.
FIELD_REWRITES = {
    "MALTERIE-REC": _build_successor_rewrites("MALTERIE-OF->trace"),
    "MALTERIE-OF": [
        *_build_predecessor_rewrites("trace->"),
        *_build_successor_rewrites("->trace"),
    ],
    "MALTERIE-EXP": [
        *_build_predecessor_rewrites("trace->MALTERIE-OF"),
        RewriteRule("BRASSERIE-REC->trace", "NumeroBL", "BonLivraison"),
    ],
    "BRASSERIE-REC": [
        RewriteRule("trace->MALTERIE-EXP", "BonLivraison", "NumeroBL"),
        RewriteRule("BRASSERIE-OF->trace", "NumeroLotReception", "C.NumeroLotSource"),
    ],
    "BRASSERIE-OF": [
        RewriteRule("trace->BRASSERIE-REC", "C.NumeroLotSource", "NumeroLotReception "),
        RewriteRule("trace->BRASSERIE-OF", "C.NumeroLotSource", "NumeroLotProduction"),
        RewriteRule(
            "BRASSERIE-COND->trace", "NumeroLotProduction", "NumeroLotProductionSource "
        ),
        RewriteRule("BRASSERIE-OF->trace", "NumeroLotProduction", "C.NumeroLotSource"),
    ],
    "BRASSERIE-COND": [
        RewriteRule("", "NumeroLotProductionSource", "NumeroLotProduction")
    ],
}

# Relationships whose downstream record lists the lot as one of several components.
# Their descriptions use "dont un" instead of "dont".
COMPONENT_RELATIONSHIPS = (
    "MALTERIE-OF->trace",
    "MALTERIE-EXP->trace",
    "BRASSERIE-OF->trace",
)

# Columns that hold a record's own number or reference another record's, by identifier type.
DECLARED_NUMBER_COLUMNS = {
    "flow": ("numero_flux",),
    "delivery": ("numero_bl",),
    "lot": ("numero_lot_reception", "numero_lot_production"),
}
REFERENCED_NUMBER_COLUMNS = {
    "flow": ("c_predecesseur_numero_flux",),
    "delivery": ("bon_livraison",),
    "lot": ("c_numero_lot_source", "numero_lot_production_source"),
}

# A malt flow has a composite key: its number, type and storage cell.
NUMBER_QUALIFIERS = {
    "numero_flux": ("type_flux", "cellule_destination"),
    "c_predecesseur_numero_flux": (
        "c_predecesseur_type_flux",
        "c_predecesseur_cellule_origine",
    ),
}
