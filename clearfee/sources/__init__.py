"""Sources and sinks: landed lines, master-data loads and the stage lake."""
