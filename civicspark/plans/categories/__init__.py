"""Report categories: uploaded outlines, the stored category tree and responsibility assignments."""
