"""Reading the feeds and the lake, writing lake and warehouse tables."""

from shoplake.sources.tables import read_table, category_tree, item_properties, shop_events, feed_lines
from shoplake.sources.workspace import shared_dir, run_dir
from shoplake.sources.lake import overwrite_partitions, publish_external, publish_table, read_lake, register_views, write_lake
from shoplake.sources.csv_feeds import finely_split, read_csv_feed

__all__ = [
    "read_table",
    "category_tree",
    "item_properties",
    "shop_events",
    "feed_lines",
    "shared_dir",
    "run_dir",
    "read_lake",
    "write_lake",
    "publish_table",
    "publish_external",
    "overwrite_partitions",
    "register_views",
    "read_csv_feed",
    "finely_split",
]
