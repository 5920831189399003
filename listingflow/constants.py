"""Fixed values of the crawl: site addresses, page patterns and code tables."""

# Site that is crawled, and the base every listing link is resolved against.
SITE = "https://www.listhub.example"
SITE_SCHEME = "https"
SITE_AUTHORITY = "www.listhub.example"
ITEM_BASE_PATH = "/en/item/"
ITEM_BASE = SITE + ITEM_BASE_PATH
INDEX_PATH_PREFIX = "/en"

# Listing links on index pages: text after href="/en/item/ up to the next quote.
ITEM_LINK_PATTERN = 'href="/en/item/([^"]*)"'
# Next-page link on index pages.
NEXT_LINK_PATTERN = 'href="([^"]*)">Next >'

# Index pages per category x region pair (page numbers 1..250).
PAGES_PER_PAIR = 250

# Attribute titles the item parser drops (normalised form).
DENIED_ATTRIBUTES = (
    "description",
    "prepayment",
    "number_of_guests",
    "lease_type",
    "minimum_rental_period",
    "noise_after_hours",
    "mortgage_is_possible",
    "handover_date",
    "places_nearby",
)

# Characters removed from price text: dollar, dram, rouble, euro signs, comma.
CURRENCY_MARKS = "$֏₽€,"

# Words that mark a price as a rental price.
RENTAL_WORDS = ("daily", "monthly")

# Yes/No/Negotiable answers: substring tested in this order -> code.
TERNARY_CODES = (("No", 10), ("Yes", 11), ("Negotiable", 12))
# Utility payment answers: substring tested in this order -> code.
UTILITY_CODES = (("Not included", 10), ("Included", 11), ("By Agreement", 12))

# Attribute groups of the cleaning rules.
AREA_ATTRIBUTES = ("floor_area", "land_area", "room_area")
COUNT_ATTRIBUTES = ("floors_in_the_building", "number_of_rooms", "number_of_bathrooms", "floor")
TERNARY_ATTRIBUTES = ("children_are_welcome", "pets_allowed")
UTILITY_ATTRIBUTES = ("utility_payments",)
HEIGHT_ATTRIBUTES = ("ceiling_height",)
# Flag attributes and the exact text that means 1.
FLAG_TEXT = (("new_construction", "Yes"), ("elevator", "Available"))

# Section headings of category pages and the name suffix each one gives.
CATEGORY_SECTIONS = (
    ("for rent", "_for_rent"),
    ("for sale", "_for_sale"),
    ("new construction", "_new_construction"),
)

# A column is kept when present on at least rows // SPARSE_DIVISOR rows.
SPARSE_DIVISOR = 5
