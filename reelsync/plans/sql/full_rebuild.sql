-- Every valid document.
{{valid_documents}}
