"""What the warehouse's relations and columns mean; stored with the tables and shown in the data dictionary."""

from starmart.plans.marts import CALENDAR_DESCRIPTIONS

# Relations by layer, and what one row of each is.
RELATIONS: dict[str, dict[str, str]] = {
    "staging": {
        "stg_customers": "A customer of the full extract, cleaned",
        "stg_nations": "A nation, cleaned",
        "stg_regions": "A region, cleaned",
        "stg_orders": "An order, cleaned; the latest of its deliveries",
        "stg_lineitems": "A line of an order, cleaned; the latest of its deliveries",
    },
    "intermediate": {
        "int_customer": "A customer with the names of its nation and region",
        "int_geography": "A nation with its region and a hashed id",
        "int_sales": "A line with its order's customer and date and its net amount",
        "int_orders": "An order with the totals of its lines",
    },
    "snapshots": {
        "customer_history": "A version of a customer between two changes",
        "geography_history": "A version of a nation and its region between two changes",
    },
    "marts": {
        "dim_customer": "A version of a customer, with the key that facts hold",
        "dim_geography": "A version of a nation and its region, with the key that facts hold",
        "dim_date": "A calendar day",
        "fact_sales": "A sold line with the versions of its customer and geography",
        "fact_orders": "An order with its line totals and the versions of its customer and geography",
    },
}

# Columns that mean the same wherever they occur.
COLUMNS: dict[str, str] = {
    "customer_id": "Customer's id in the source system",
    "customer_name": "Customer's name in upper case",
    "customer_address": "Customer's street address in upper case",
    "customer_phone": "Customer's phone number with its country code",
    "account_balance": "Customer's account balance; negative if the customer owes money",
    "market_segment": "Market segment that the customer belongs to",
    "nation_id": "Nation's id in the source system",
    "nation_name": "Nation's name in upper case",
    "region_id": "Region's id in the source system",
    "region_name": "Region's name in upper case; missing if the region is unknown",
    "geo_id": "Hash of nation id and region id",
    "comment": "Remark of the source system in upper case",
    "updated_at": "Time of the change that the row shows, or of the run that loaded it",
    "order_id": "Order's id in the source system",
    "order_date": "Day on which the order was placed; missing if unreadable",
    "order_status": "State of the order: F finished, O open, P partly finished",
    "order_priority": "Priority of the order, from 1-URGENT downwards",
    "total_price": "Order total as the source system states it",
    "clerk": "Clerk who took the order",
    "ship_priority": "Shipping priority of the order; higher ships first",
    "line_number": "Line's number within its order",
    "part_id": "Part that was ordered",
    "supplier_id": "Supplier who ships the line",
    "quantity": "Number of parts ordered",
    "extended_price": "Line's price before discount; negative for credits",
    "discount": "Discount as a fraction of the price",
    "tax": "Tax as a fraction of the price",
    "net_amount": "Price after discount, without tax",
    "return_flag": "Whether the line was returned (R), accepted (A) or neither (N)",
    "line_status": "State of the line: F finished, O open",
    "ship_date": "Day on which the line ships; missing if unknown",
    "commit_date": "Day by which delivery was promised",
    "receipt_date": "Day on which the customer received the line",
    "ship_instruct": "Instruction for the delivery",
    "ship_mode": "Means of transport",
    "line_count": "Number of lines; missing for an order without lines",
    "total_quantity": "Sum of the lines' quantities",
    "gross_amount": "Sum of the lines' prices before discount",
    "min_ship_date": "First day on which a line ships",
    "max_ship_date": "Last day on which a line ships",
    "valid_from": "Time from which the version is valid",
    "valid_to": "Time at which the next version or a deletion ends this one; missing while it is valid",
    "is_current": "Whether the version is still valid",
    "customer_scd_key": "Key of a customer version: hash of customer id and valid_from",
    "geo_scd_key": "Key of a geography version: hash of geo_id and valid_from",
    "sales_line_key": "Key of a sold line: hash of order id and line number",
    "order_fact_key": "Key of an order: hash of its id",
    "year": "Calendar year",
    "month": "Month of the year, 1 to 12",
    "day": "Day of the month",
    "quarter": "Quarter of the year, 1 to 4",
    **CALENDAR_DESCRIPTIONS,
}

# Columns that mean something narrower in one relation.
COLUMNS_OF: dict[str, dict[str, str]] = {
    "fact_orders": {"net_amount": "Sum of the lines' prices after discount, without tax"},
    "int_orders": {"net_amount": "Sum of the lines' prices after discount, without tax"},
}


def column_descriptions(relation: str, columns: list[str]) -> dict[str, str]:
    """The description of each column of a relation; a column without one is an error."""
    own = COLUMNS_OF.get(relation, {})
    return {c: own.get(c) or COLUMNS[c] for c in columns}
