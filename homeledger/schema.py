"""Field names of the property feed, grouped by role.

The feed uses mixed-case field names. Tables use lowercase names throughout, and the original casing
is restored only in CSV exports for other tools.
"""

# Fields of a monthly listings extract, in extract order and with the feed's casing.
_LISTING_NAMES = """
    OriginalListPrice ListingKey CloseDate ClosePrice ListAgentFirstName ListAgentLastName Latitude
    Longitude UnparsedAddress PropertyType LivingArea ListPrice DaysOnMarket ListOfficeName
    BuyerOfficeName CoListOfficeName ListAgentFullName CoListAgentFirstName CoListAgentLastName
    BuyerAgentMlsId BuyerAgentFirstName BuyerAgentLastName FireplacesTotal AssociationFeeFrequency
    AboveGradeFinishedArea ListingKeyNumeric MLSAreaMajor TaxAnnualAmount CountyOrParish MlsStatus
    ElementarySchool AttachedGarageYN ParkingTotal BuilderName PropertySubType LotSizeAcres
    SubdivisionName BuyerOfficeAOR YearBuilt StreetNumberNumeric ListingId BathroomsTotalInteger City
    TaxYear BuildingAreaTotal BedroomsTotal ContractStatusChangeDate ElementarySchoolDistrict
    CoBuyerAgentFirstName PurchaseContractDate ListingContractDate BelowGradeFinishedArea BusinessType
    StateOrProvince CoveredSpaces MiddleOrJuniorSchool FireplaceYN Stories HighSchool Levels
    LotSizeDimensions LotSizeArea MainLevelBedrooms NewConstructionYN GarageSpaces HighSchoolDistrict
    PostalCode AssociationFee LotSizeSquareFeet MiddleOrJuniorSchoolDistrict
""".split()

# A sold extract adds seven leading and two trailing fields.
_SOLD_NAMES = [
    *"BuyerAgentAOR ListAgentAOR Flooring ViewYN WaterfrontYN BasementYN PoolPrivateYN".split(),
    *_LISTING_NAMES,
    *"OriginatingSystemName OriginatingSystemSubName".split(),
]

# The history table retains three legacy fields from older sold extracts.
_HISTORY_NAMES = [
    *_SOLD_NAMES,
    "ListAgentEmail",
    "BuyerAgencyCompensationType",
    "BuyerAgencyCompensation",
]


def _fields(names: str) -> tuple[str, ...]:
    return tuple(names.split())


FEED_NAMES = {name.lower(): name for name in _HISTORY_NAMES}
LISTING_FIELDS = tuple(name.lower() for name in _LISTING_NAMES)
SOLD_FIELDS = tuple(name.lower() for name in _SOLD_NAMES)
HISTORY_FIELDS = tuple(FEED_NAMES)

SOLD = "sold"
LISTINGS = "listings"
EXTRACT_FIELDS = {SOLD: SOLD_FIELDS, LISTINGS: LISTING_FIELDS}
STORED_FIELDS = {SOLD: HISTORY_FIELDS, LISTINGS: LISTING_FIELDS}
HISTORY_TABLES = {SOLD: "sold_history", LISTINGS: "listing_history"}
PULL_TABLES = {SOLD: "sold_pulls", LISTINGS: "listing_pulls"}

# Lineage metadata columns. They are propagated with each row but are not data fields.
LINEAGE_COLUMNS = ("source_month", "pulled_at")
# Finer-grained lineage for tables built from pages and files. Breaks ties on pulled_at: higher values are later.
ORIGIN_COLUMNS = ("page_id", "file_id", "record_no")

RATE_COLUMN = "rate_30yr_fixed"
RESIDENTIAL = "Residential"
RESIDENTIAL_LEASE = "ResidentialLease"
CLOSED_STATUSES = ("closed", "sold")
UNKNOWN = "Unknown"
UNKNOWN_AGENT = f"{UNKNOWN} {UNKNOWN}"

KEY_FIELDS = ("listingkey", "listingkeynumeric")
DATE_FIELDS = (
    "closedate",
    "purchasecontractdate",
    "listingcontractdate",
    "contractstatuschangedate",
)
BOOLEAN_FIELDS = tuple(name for name in HISTORY_FIELDS if name.endswith("yn"))

# Numeric fields used in analysis.
MEASURES = _fields("""
    closeprice listprice originallistprice livingarea lotsizeacres lotsizesquarefeet lotsizearea
    bedroomstotal bathroomstotalinteger daysonmarket yearbuilt latitude longitude
""")

NUMERIC_FIELDS = MEASURES + _fields("""
    fireplacestotal abovegradefinishedarea belowgradefinishedarea buildingareatotal taxannualamount
    taxyear parkingtotal coveredspaces garagespaces streetnumbernumeric stories mainlevelbedrooms
    associationfee buyeragencycompensation
""")

# Categorical fields that reports group and filter by.
CATEGORIES = _fields("""
    propertysubtype countyorparish city postalcode mlsareamajor listofficename buyerofficename
    listagentfirstname listagentlastname buyeragentfirstname buyeragentlastname mlsstatus
""")

# Maps each agent full-name column to its first-name and last-name fields.
AGENT_NAMES = {
    "listagentfullname": ("listagentfirstname", "listagentlastname"),
    "buyeragentfullname": ("buyeragentfirstname", "buyeragentlastname"),
}

# Columns that the cleaned tables keep regardless of sparsity.
CORE_COLUMNS = (
    "listingkey",
    "listingid",
    "propertytype",
    *DATE_FIELDS,
    *(name for name in MEASURES if name != "lotsizearea"),
    *CATEGORIES,
    *AGENT_NAMES,
    "year_month",
    RATE_COLUMN,
)

# Addresses, contact details and system metadata, which the cleaned tables never publish.
PRIVATE_FIELDS = _fields("""
    unparsedaddress streetnumbernumeric streetname streetnumber streetsuffix unitnumber
    listagentemail buyeragentemail colistagentemail cobuyeragentemail
    originatingsystemname originatingsystemsubname sourcesystemname sourcesystemkey
    buyeragencycompensation buyeragencycompensationtype
    colistagentfirstname colistagentlastname colistofficename
    cobuyeragentfirstname cobuyeragentlastname cobuyerofficename businesstype
""")


def get_data_fields(columns: list[str]) -> list[str]:
    """Return ``columns`` without the lineage and origin columns."""
    return [name for name in columns if name not in LINEAGE_COLUMNS + ORIGIN_COLUMNS]


def get_version_order_columns(columns: list[str]) -> list[str]:
    """Return the sort keys for a listing's versions: ``pulled_at``, then any origin columns in ``columns``."""
    return ["pulled_at", *(name for name in ORIGIN_COLUMNS if name in columns)]


def get_text_fields(columns: list[str]) -> list[str]:
    """Return the fields that hold raw strings: every data field except the listing key."""
    return [name for name in get_data_fields(columns) if name != "listingkey"]
