"""Binary image file formats. These helpers process a single header or tile; Spark handles the rest."""
