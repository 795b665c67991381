"""Writers: document index segments, watermark state, quarantine and bulk export/delivery."""
