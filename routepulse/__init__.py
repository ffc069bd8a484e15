"""Service frequency analyses and map layers for GTFS timetables, on Apache Spark."""

from routepulse.exports import export_all_layers, export_line_layer, export_stop_layer
from routepulse.feed import Feed
from routepulse.operators.lengths import with_length
from routepulse.operators.segments import route_segments
from routepulse.operators.stop_frequency import stop_frequency
from routepulse.operators.trips import ALL_MODES, BUS
from routepulse.operators.windows import Cutoffs, CutoffSets
from routepulse.session import open_session, session_builder
from routepulse.sources.archives import read_feed_zips
from routepulse.sources.folders import read_feed_folders
from routepulse.sources.layers import read_layer, write_layer
from routepulse.sources.shapefile_source import register_shapefiles
from routepulse.sources.tables import load_feed, save_bucketed
from routepulse.workspace import clear_scratch

__all__ = [
    "ALL_MODES",
    "BUS",
    "CutoffSets",
    "Cutoffs",
    "Feed",
    "clear_scratch",
    "export_all_layers",
    "export_line_layer",
    "export_stop_layer",
    "load_feed",
    "open_session",
    "read_feed_folders",
    "read_feed_zips",
    "read_layer",
    "register_shapefiles",
    "route_segments",
    "save_bucketed",
    "session_builder",
    "stop_frequency",
    "with_length",
    "write_layer",
]
