"""ERP code lists and the labels that the library assigns.

A *record* is one row of the item master. An *article* is the physical part, which may have been entered
under several records. It is identified by its canonical item number, that of the surviving record after a merge.
"""

ARTICLE_KEY = "canonical_item_number"

# Posting types of the stock ledger.
USAGE_TYPES = ("ISSUE", "BACKFLUSH")
MOVEMENT_TYPES = ("ISSUE", "BACKFLUSH", "RECEIPT")
REGULAR_TYPES = ("ISSUE", "BACKFLUSH", "RECEIPT", "ADJUST")
INFLOW_TYPES = ("RECEIPT", "RETURN", "ADJUST")
OUTFLOW_TYPES = ("ISSUE", "BACKFLUSH", "SCRAP")

# Adjustment reason codes: those posted by physical counts, nonspecific ones, those the audit flags, and those
# that the ERP has accepted since go-live.
COUNT_REASONS = ("COUNT", "CYCLE")
VAGUE_REASONS = ("ADJ", "VAR", "MISC")
CATCH_ALL_REASONS = ("ADJ", "VAR", "MISC", "COUNT")
ALLOWED_REASONS = ("CYCLE", "DAMAGE", "SCRAP", "RECOUNT", "RETURN")

# Item codes used for free-text purchases, and logins shared by multiple users.
GENERIC_ITEMS = ("NONSTOCK", "MISC", "SHOPSUPPLY")
SHARED_LOGINS = ("ASSY1", "FAB1", "RECV")
SERVICE_ORDER_PREFIX = "SO-"

# Item number prefixes that identify a category, and the default class for unclassified records.
CATEGORIES = ("MEC", "ELE", "RM", "FAS", "HDW", "FIT", "CON", "SVC")
DEFAULT_CLASS = "MISC"

# The stockroom's wording for each kind of posting correction.
CORRECTION_TEXTS = {
    "wrong_item": "re-pointed to correct item",
    "quantity": "quantity corrected",
    "duplicate": "duplicate posting reversed",
}

# Daily position scenarios: actual history, and the same demand replenished using corrected master data.
ACTUAL_SCENARIO = "as_is"
CORRECTED_SCENARIO = "corrected"

# Labels that the library assigns. Segments and classes are encoded by their index in the feature tables.
SEGMENTS = ("smooth", "erratic", "lumpy", "intermittent")
ABC_CLASSES = ("A", "B", "C")
CRITICALITIES = ("line", "service", "standard")
QUEUE_STATUSES = ("ORDER NOW", "ORDER SOON", "OK")
TRACED_CAUSES = ("phantom_on_order", "stale_lead_time", "unrecorded_consumption")
