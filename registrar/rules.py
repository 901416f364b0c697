"""Fixed values of the directory's load rules.

These are the literal tokens, codes and patterns the cleaning and validation
jobs compare against. They are parameters of the jobs; these are the defaults.
"""

from __future__ import annotations

# White space as the cleaning rules understand it: tab, LF, VT, FF, CR, space,
# no-break space, ogham space, the U+2000..U+200A spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space and the byte-order mark. Written as a Java regex character class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]"
)

# Characters whose presence suggests UTF-8 text that was decoded as CP1251.
MOJIBAKE_MARKERS = "РСВЂ‚ѓ„…†‡‰‹Ќўµ»є°"

# Characters counted as Cyrillic letters when judging a mojibake repair.
CYRILLIC_LETTERS_CLASS = "[а-яА-ЯёЁ]"

# Values that mean "no value" in rating, site and phone, compared after
# trimming and lower-casing.
PLACEHOLDERS = (
    "n/a", "na", "нет", "нет данных", "нет сайта", "none", "null", "undefined", "-", "—", "",
)

# Leading legal forms dropped from a company name when building the match key.
LEGAL_FORMS = ("ооо", "оао", "зао", "пао", "ао", "ип", "чп")

# Dashes removed when folding a city name into its alias key.
CITY_KEY_DASHES = "-‑–—"

# A well-formed company id: c_ and ten ASCII digits.
ID_PATTERN = "^c_[0-9]{10}\\z"

# Columns a review feed must carry, in this order.
FEED_COLUMNS = (
    "id", "name", "category", "city", "address", "rating", "reviews_count", "site", "phone",
)

# Page export files: page_, one or more ASCII digits, .json.
PAGE_FILE_PATTERN = "^page_[0-9]+\\.json\\z"
# Review feed files: review_, one or more ASCII digits, .csv.
FEED_FILE_PATTERN = "^review_[0-9]+\\.csv\\z"

# Faults of a delivered file that keep it from landing.
NOT_UTF8 = "NOT_UTF8"
BAD_PAGE = "BAD_PAGE"
BAD_QUOTES = "BAD_QUOTES"

# Source labels of stored companies.
SOURCE_PAGES = "json_pages"
SOURCE_FEED = "review_csv"
# Label of the ledger rows of runs that try quarantined records again.
SOURCE_RETRY = "reject_log"

# Fix codes written to the fix journal.
MOJIBAKE_FIXED = "MOJIBAKE_FIXED"
CITY_CANONICALIZED = "CITY_CANONICALIZED"
WHITESPACE_TRIMMED = "WHITESPACE_TRIMMED"
DECIMAL_COMMA_FIXED = "DECIMAL_COMMA_FIXED"
SITE_SCHEME_FIXED = "SITE_SCHEME_FIXED"
PLACEHOLDER_TO_NULL = "PLACEHOLDER_TO_NULL"
# A stored value that changed when stored companies were cleaned again.
RECLEANED = "RECLEANED"

# Reject codes written to the quarantine journal.
EMPTY_ROW = "EMPTY_ROW"
MISSING_ID = "MISSING_ID"
BAD_ID = "BAD_ID"
MISSING_NAME = "MISSING_NAME"
BAD_RATING = "BAD_RATING"
BAD_REVIEWS_COUNT = "BAD_REVIEWS_COUNT"
DUPLICATE_ID_IN_SOURCE = "DUPLICATE_ID_IN_SOURCE"
DUPLICATE_ID_IN_FILE = "DUPLICATE_ID_IN_FILE"
DUPLICATE_COMPANY = "DUPLICATE_COMPANY"
COLUMN_SHIFT = "COLUMN_SHIFT"
ALREADY_IN_DB = "ALREADY_IN_DB"

# Warning codes of a feed load.
INVALID_SITE = "INVALID_SITE"
PHONE_DIGITS = "PHONE_DIGITS"
PHONE_LETTERS = "PHONE_LETTERS"
SHARED_PHONE = "SHARED_PHONE"
SHARED_SITE = "SHARED_SITE"

# Search paging limits.
DEFAULT_PER_PAGE = 25
MAX_PER_PAGE = 100
