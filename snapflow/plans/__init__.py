"""Planning for file copies, segment splits, key range boundaries and output release schedules."""
