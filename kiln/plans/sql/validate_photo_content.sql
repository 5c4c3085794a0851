-- Rows whose content is not a complete PNG (these tables hold no JPEG).
SELECT photo_id, path, length FROM labeled_photos WHERE NOT coalesce((starts_with(hex(content), '89504E470D0A1A0A') AND ends_with(hex(content), '0000000049454E44AE426082')), false)
