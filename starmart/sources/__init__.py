"""Raw extract schemas, conformed reads, deliveries and stored warehouse state."""

from starmart.sources.buckets import bucket_count, in_buckets, write_buckets
from starmart.sources.catalog import (
    REQUIRED_COLUMNS,
    SOURCE_SCHEMAS,
    STAGING_TYPES,
    Delivery,
    first_delivery,
    new_in_second_delivery,
    read_source,
    read_tables,
    second_delivery,
    table_path,
)
from starmart.sources.catalogue import Catalogue
from starmart.sources.storage import (
    Part,
    StateLocation,
    discard_work_dir,
    is_stored,
    new_work_dir,
    publish_table,
    publish_view,
    shared_root,
    write_relation,
)

__all__ = [
    "REQUIRED_COLUMNS",
    "SOURCE_SCHEMAS",
    "STAGING_TYPES",
    "Catalogue",
    "Delivery",
    "Part",
    "StateLocation",
    "bucket_count",
    "discard_work_dir",
    "first_delivery",
    "in_buckets",
    "is_stored",
    "new_in_second_delivery",
    "new_work_dir",
    "publish_table",
    "publish_view",
    "read_source",
    "read_tables",
    "second_delivery",
    "shared_root",
    "table_path",
    "write_buckets",
    "write_relation",
]
