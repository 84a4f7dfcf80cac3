"""Jobs that ingest booking lists and workbooks and incrementally update the stored bookings."""
