"""Store maintenance: inspection, export, compaction, repair and summary refresh."""
