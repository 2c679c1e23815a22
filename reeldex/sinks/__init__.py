"""Writers for keyed collections, bulk files and search services."""
