"""Ad hoc queries for inspecting a catalog or a feed delivery, one job step at a time."""
