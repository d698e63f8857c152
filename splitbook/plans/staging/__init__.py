"""The staging layer: one cleaned and keyed view per raw sheet."""
