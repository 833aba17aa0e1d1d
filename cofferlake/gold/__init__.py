"""The Gold star schema: five dimension tables and two fact tables with amounts in NPR."""
